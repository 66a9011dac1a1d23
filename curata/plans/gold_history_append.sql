-- History after runs on 2025-01-01 06:00, 2025-01-02 06:00 and 09:30 UTC (the last run of a day wins).
WITH inv AS (
  SELECT product_id, weight_g, product_category_name FROM (SELECT product_id, product_category_name,
         CASE WHEN regexp_full_match(trim(product_weight_g), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(product_weight_g) AS DOUBLE) END AS weight_g
  FROM raw_products) AS p
  WHERE product_id IS NOT NULL AND weight_g IS NOT NULL AND NOT isnan(weight_g) AND weight_g > 0
),
tot AS (
  SELECT product_id, count(order_id) AS total_sales FROM (SELECT order_id, CAST(order_item_id AS VARCHAR) AS item_number, product_id, seller_id,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(trim(freight_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(freight_value) AS DOUBLE) END AS freight,
         CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(shipping_limit_date, 26) AS TIMESTAMP) END AS ship_by
  FROM raw_order_items
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    AND CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END IS NOT NULL) AS l
  WHERE product_id IS NOT NULL GROUP BY product_id
),
g AS (
  SELECT inv.product_id, inv.weight_g, inv.product_category_name, CAST(tot.total_sales AS BIGINT) AS total_sales,
         round(tot.total_sales / inv.weight_g, 6) AS sales_velocity
  FROM inv JOIN tot ON inv.product_id = tot.product_id
),
gold AS (
  SELECT *, CASE WHEN sales_velocity > 0.5 THEN 'URGENTE' WHEN sales_velocity > 0.2 THEN 'MONITORIZAR' ELSE 'ESTABLE' END AS reorder_status
  FROM g
),
runs AS (
  SELECT * FROM (VALUES (DATE '2025-01-01', TIMESTAMP '2025-01-01 06:00:00'),
                        (DATE '2025-01-02', TIMESTAMP '2025-01-02 09:30:00')) AS r(run_date, as_of)
)
SELECT runs.run_date, product_id, weight_g, total_sales, sales_velocity, reorder_status, runs.as_of AS processing_timestamp
FROM gold, runs
