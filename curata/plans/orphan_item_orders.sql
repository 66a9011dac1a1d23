-- Distinct line order ids NOT IN the order ids.
SELECT count(DISTINCT order_id) AS orphan_order_ids FROM (SELECT order_id, order_item_id, product_id,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(trim(freight_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(freight_value) AS DOUBLE) END AS freight
  FROM raw_order_items) AS t
WHERE order_id NOT IN (SELECT order_id FROM raw_orders)
