-- Per person: customer ids, orders, first and last purchase.
WITH people AS (SELECT DISTINCT customer_unique_id, customer_id FROM raw_customers WHERE customer_id IS NOT NULL),
o AS (SELECT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(order_purchase_timestamp, 26) AS TIMESTAMP) END AS purchase_at
  FROM raw_orders)
SELECT people.customer_unique_id, count(DISTINCT people.customer_id) AS customer_ids,
       count(DISTINCT o.order_id) AS orders, min(o.purchase_at) AS first_purchase, max(o.purchase_at) AS last_purchase
FROM people LEFT JOIN o ON o.customer_id = people.customer_id GROUP BY 1
