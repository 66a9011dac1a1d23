-- Products with a numeric weight.
SELECT product_id, product_category_name,
         CASE WHEN regexp_full_match(trim(product_weight_g), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(product_weight_g) AS DOUBLE) END AS weight_g
  FROM raw_products
