-- Revenue overstatement of the line-by-payment grain.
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
),
once AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price_text, freight_value, shipping_limit_date, price FROM good)
SELECT (SELECT count(*) FROM good) AS sales_rows, (SELECT count(*) FROM once) AS item_rows,
       (SELECT CAST(CAST(sum(TRY_CAST(price AS DECIMAL(38,10))) AS VARCHAR) AS DOUBLE) FROM good) AS price_sum,
       (SELECT CAST(CAST(sum(TRY_CAST(price AS DECIMAL(38,10))) AS VARCHAR) AS DOUBLE) FROM once) AS price_sum_once,
       CAST(CAST((SELECT sum(TRY_CAST(price AS DECIMAL(38,10))) FROM good) - (SELECT sum(TRY_CAST(price AS DECIMAL(38,10))) FROM once) AS VARCHAR) AS DOUBLE) AS overstatement
