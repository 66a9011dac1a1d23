-- First five lines by order id, line number and total.
SELECT order_id, order_item_id, price + freight AS total_per_item FROM (SELECT order_id, order_item_id, product_id,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(trim(freight_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(freight_value) AS DOUBLE) END AS freight
  FROM raw_order_items) AS t
ORDER BY order_id ASC NULLS LAST, order_item_id ASC NULLS LAST, total_per_item ASC NULLS LAST LIMIT 5
