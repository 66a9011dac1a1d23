-- Raw order lines rejected by the Silver cleaning, with the first failing reason.
SELECT * FROM (
  SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, shipping_limit_date,
         CASE WHEN order_id IS NULL THEN 'missing_order_id'
              WHEN product_id IS NULL THEN 'missing_product_id'
              WHEN price IS NULL THEN 'missing_price'
              WHEN CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END IS NULL THEN 'malformed_price' END AS reason
  FROM raw_order_items
) AS tagged WHERE reason IS NOT NULL
