-- Lines whose shipping deadline precedes their order's purchase time.
SELECT l.order_id, l.item_number, o.purchase_at, l.ship_by
FROM (SELECT DISTINCT * FROM (SELECT order_id, CAST(order_item_id AS VARCHAR) AS item_number, product_id, seller_id,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(trim(freight_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(freight_value) AS DOUBLE) END AS freight,
         CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(shipping_limit_date, 26) AS TIMESTAMP) END AS ship_by
  FROM raw_order_items
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    AND CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END IS NOT NULL) AS a) AS l
JOIN (SELECT DISTINCT * FROM (SELECT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(order_purchase_timestamp, 26) AS TIMESTAMP) END AS purchase_at
  FROM raw_orders) AS b) AS o ON l.order_id = o.order_id
WHERE l.ship_by IS NOT NULL AND o.purchase_at IS NOT NULL AND l.ship_by < o.purchase_at
