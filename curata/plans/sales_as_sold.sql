-- Order lines with the last change of their product, by position, among those committed by the purchase.
WITH lines AS (SELECT row_number() OVER () AS line, * FROM (SELECT order_id, CAST(order_item_id AS VARCHAR) AS item_number, product_id, seller_id,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(trim(freight_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(freight_value) AS DOUBLE) END AS freight,
         CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(shipping_limit_date, 26) AS TIMESTAMP) END AS ship_by
  FROM raw_order_items
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    AND CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END IS NOT NULL)),
bought AS (SELECT DISTINCT order_id, purchase_at FROM (SELECT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(order_purchase_timestamp, 26) AS TIMESTAMP) END AS purchase_at
  FROM raw_orders)),
sold AS (SELECT line, order_id, item_number, product_id, price, purchase_at FROM lines LEFT JOIN bought USING (order_id)),
known AS (
  SELECT line, arg_max(c, c.log_position) AS c FROM sold JOIN product_changes c
  ON c.product_id = sold.product_id AND c.source_ts <= sold.purchase_at GROUP BY line
)
SELECT order_id, item_number, product_id, price, purchase_at,
  CASE WHEN c.change_type <> 'DELETE' THEN c.product_category_name END AS product_category_name,
  CASE WHEN c.change_type <> 'DELETE' THEN c.product_weight_g END AS product_weight_g,
  CASE WHEN c.change_type <> 'DELETE' THEN c.log_position END AS log_position
FROM sold LEFT JOIN known USING (line)
