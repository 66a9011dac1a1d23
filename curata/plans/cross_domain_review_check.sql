-- Reviews whose order is missing from the orders (NULL keys ignored).
SELECT review_id, order_id FROM raw_reviews r
WHERE review_id IS NOT NULL AND order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = r.order_id)
