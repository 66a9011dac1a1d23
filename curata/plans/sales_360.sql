-- Each distinct sales line with its order, customer, category, payment and review score.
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
  FROM raw_orders),
reviews AS (
  SELECT DISTINCT review_id, order_id, review_comment_title AS title, review_comment_message AS message,
         CASE WHEN regexp_full_match(trim(review_score), '[+-]?[0-9]+') THEN TRY_CAST(trim(review_score) AS INT) END AS score,
         CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(review_creation_date AS TIMESTAMP) END AS created
  FROM raw_reviews),
one_order AS (
  SELECT * FROM orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_status NULLS LAST, purchase_at NULLS LAST, customer_id NULLS LAST) = 1),
person AS (
  SELECT customer_id, customer_unique_id, upper(trim(customer_state)) AS state FROM raw_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id NULLS LAST, state NULLS LAST) = 1),
named AS (
  SELECT product_id, min(category_name_english) AS category
  FROM raw_products JOIN category_translation ON category_name = product_category_name GROUP BY product_id),
paid AS (
  SELECT order_id, payment_type FROM raw_payments
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY payment_sequential NULLS LAST, payment_type NULLS LAST) = 1),
scored AS (SELECT order_id, avg(score) AS review_score FROM (SELECT DISTINCT review_id, order_id, score FROM reviews) GROUP BY order_id)
SELECT i.*, order_status, purchase_at, customer_unique_id, state, coalesce(category, 'unknown'), payment_type, review_score
FROM items i LEFT JOIN one_order o ON o.order_id = i.order_id LEFT JOIN person c ON c.customer_id = o.customer_id
LEFT JOIN named n ON n.product_id = i.product_id LEFT JOIN paid p ON p.order_id = i.order_id
LEFT JOIN scored r ON r.order_id = i.order_id
