-- Lines bought after their shipping deadline, per seller and purchase month.
WITH items AS (
  SELECT DISTINCT order_id, CAST(order_item_id AS VARCHAR) AS item_number, product_id, seller_id,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(trim(freight_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(freight_value) AS DOUBLE) END AS freight,
         CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(shipping_limit_date, 26) AS TIMESTAMP) END AS ship_by
  FROM raw_order_items
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')),
orders AS (
  SELECT DISTINCT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(order_purchase_timestamp, 26) AS TIMESTAMP) END AS purchase_at
  FROM raw_orders)
SELECT seller_id, CAST(date_trunc('month', purchase_at) AS DATE) AS month, count(*) AS item_lines,
       count(*) FILTER (purchase_at > ship_by) AS late_lines,
       count(*) FILTER (purchase_at > ship_by) / count(*) AS late_share
FROM items JOIN orders USING (order_id)
WHERE ship_by IS NOT NULL AND purchase_at IS NOT NULL GROUP BY ALL
