-- Distinct orders per normalised status.
SELECT coalesce(lower(trim(order_status)), 'unknown') AS status, count(DISTINCT order_id) AS orders FROM raw_orders GROUP BY 1
