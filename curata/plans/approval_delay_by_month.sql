-- Orders, approvals, mean approval delay in hours and early approvals per purchase month.
WITH o AS (
  SELECT DISTINCT order_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(order_purchase_timestamp, 26) AS TIMESTAMP) END AS purchase_at, CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(order_approved_at, 26) AS TIMESTAMP) END AS approved_at
  FROM raw_orders WHERE order_id IS NOT NULL
)
SELECT CAST(date_trunc('month', purchase_at) AS DATE) AS month, count(*) AS orders, count(approved_at) AS approved,
       CAST(sum(epoch_us(approved_at) - epoch_us(purchase_at)) AS DOUBLE) / CAST(count(approved_at) AS DOUBLE) / CAST(3600000000 AS DOUBLE) AS avg_approval_hours,
       count(*) FILTER (WHERE approved_at < purchase_at) AS approved_before_purchase
FROM o WHERE purchase_at IS NOT NULL GROUP BY 1
