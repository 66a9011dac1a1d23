-- Mean review score per product over the orders that contained it.
WITH pairs AS (SELECT DISTINCT product_id, order_id FROM (SELECT order_id, CAST(order_item_id AS VARCHAR) AS item_number, product_id, seller_id,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(trim(freight_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(freight_value) AS DOUBLE) END AS freight,
         CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(shipping_limit_date, 26) AS TIMESTAMP) END AS ship_by
  FROM raw_order_items
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    AND CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END IS NOT NULL) AS a),
r AS (SELECT DISTINCT review_id, order_id, score FROM (SELECT review_id, order_id, CASE WHEN regexp_full_match(trim(review_score), '[+-]?[0-9]+') THEN TRY_CAST(trim(review_score) AS INTEGER) END AS score,
         review_comment_title, review_comment_message,
         CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(review_creation_date AS TIMESTAMP) END AS creation_date
  FROM raw_reviews) AS b WHERE score IS NOT NULL AND order_id IS NOT NULL)
SELECT product_id, count(*) AS reviews, avg(score) AS avg_score FROM pairs JOIN r ON pairs.order_id = r.order_id GROUP BY 1
