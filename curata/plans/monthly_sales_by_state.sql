-- Orders and revenue per customer state and purchase month.
WITH o AS (SELECT DISTINCT * FROM (SELECT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(order_purchase_timestamp, 26) AS TIMESTAMP) END AS purchase_at
  FROM raw_orders) AS a WHERE purchase_at IS NOT NULL AND order_id IS NOT NULL),
st AS (SELECT customer_id, min(upper(trim(customer_state))) AS state FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY 1),
l AS (SELECT order_id, sum(TRY_CAST(price AS DECIMAL(38,10))) AS revenue FROM (SELECT DISTINCT * FROM (SELECT order_id, CAST(order_item_id AS VARCHAR) AS item_number, product_id, seller_id,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(trim(freight_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(freight_value) AS DOUBLE) END AS freight,
         CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(shipping_limit_date, 26) AS TIMESTAMP) END AS ship_by
  FROM raw_order_items
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    AND CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END IS NOT NULL) AS b) AS c GROUP BY 1)
SELECT coalesce(st.state, 'unknown') AS state, CAST(date_trunc('month', o.purchase_at) AS DATE) AS month,
       count(DISTINCT o.order_id) AS orders, CAST(CAST(sum(coalesce(l.revenue, 0)) AS VARCHAR) AS DOUBLE) AS revenue
FROM o LEFT JOIN st ON o.customer_id = st.customer_id LEFT JOIN l ON o.order_id = l.order_id GROUP BY 1, 2
