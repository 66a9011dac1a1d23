-- Sum, mean and maximum line price.
SELECT CAST(CAST(sum(TRY_CAST(price AS DECIMAL(38,10))) AS VARCHAR) AS DOUBLE) AS price_sum,
       CAST(CAST(sum(TRY_CAST(price AS DECIMAL(38,10))) AS VARCHAR) AS DOUBLE) / CAST(count(TRY_CAST(price AS DECIMAL(38,10))) AS DOUBLE) AS price_avg,
       max(price) AS price_max FROM (SELECT order_id, order_item_id, product_id,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(trim(freight_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(freight_value) AS DOUBLE) END AS freight
  FROM raw_order_items) AS t
