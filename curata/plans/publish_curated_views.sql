-- Rows of every published curated view.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp FROM raw_orders WHERE order_id IS NOT NULL),
i AS (SELECT DISTINCT * FROM raw_order_items WHERE order_id IS NOT NULL),
p AS (SELECT DISTINCT * FROM raw_payments WHERE order_id IS NOT NULL),
j AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
         i.order_item_id, i.product_id, i.seller_id, i.price AS price_text, i.freight_value, i.shipping_limit_date,
         p.payment_type, p.payment_value
  FROM o JOIN i ON o.order_id = i.order_id JOIN p ON o.order_id = p.order_id
  WHERE i.price IS NOT NULL AND i.price <> '' AND o.order_status IS NOT NULL AND o.order_status <> 'canceled'
),
t AS (
  SELECT *, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(order_purchase_timestamp, 26) AS TIMESTAMP) END AS purchase_at,
         CASE WHEN regexp_full_match(trim(price_text), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price_text) AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(trim(freight_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(freight_value) AS DOUBLE) END AS freight,
         CASE WHEN regexp_full_match(trim(payment_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(payment_value) AS DOUBLE) END AS total_payment
  FROM j
),
good AS (
  SELECT * FROM t
  WHERE NOT (order_purchase_timestamp IS NOT NULL AND purchase_at IS NULL)
    AND NOT (price_text IS NOT NULL AND price IS NULL)
    AND NOT (freight_value IS NOT NULL AND freight IS NULL)
    AND NOT (payment_value IS NOT NULL AND total_payment IS NULL)
)
SELECT 'clean_order_items' AS view_name, (SELECT count(*) FROM (SELECT order_id, CAST(order_item_id AS VARCHAR) AS item_number, product_id, seller_id,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(trim(freight_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(freight_value) AS DOUBLE) END AS freight,
         CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(shipping_limit_date, 26) AS TIMESTAMP) END AS ship_by
  FROM raw_order_items
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    AND CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END IS NOT NULL) AS a) AS row_count
UNION ALL SELECT 'validated_sales', (SELECT count(*) FROM good)
UNION ALL SELECT 'typed_reviews', (SELECT count(*) FROM raw_reviews)
UNION ALL SELECT 'typed_geolocation', (SELECT count(*) FROM raw_geolocation)
UNION ALL SELECT 'customer_profile', (SELECT count(*) FROM raw_customers)
UNION ALL SELECT 'clean_customers', (SELECT count(*) FROM raw_customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'clean_reviews', (SELECT count(*) FROM raw_reviews WHERE review_id IS NOT NULL)
UNION ALL SELECT 'silver_geolocation', (SELECT count(*) FROM raw_geolocation)
UNION ALL SELECT 'clean_payments', (SELECT count(*) FROM raw_payments)
UNION ALL SELECT 'clean_orders', (SELECT count(*) FROM raw_orders)
UNION ALL SELECT 'typed_order_items', (SELECT count(*) FROM raw_order_items)
UNION ALL SELECT 'clean_products', (SELECT count(*) FROM raw_products)
UNION ALL SELECT 'sales_lines', (SELECT count(*) FROM (SELECT order_id, CAST(order_item_id AS VARCHAR) AS item_number, product_id, seller_id,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(trim(freight_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(freight_value) AS DOUBLE) END AS freight,
         CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(shipping_limit_date, 26) AS TIMESTAMP) END AS ship_by
  FROM raw_order_items
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    AND CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END IS NOT NULL) AS b)
