-- Missing and malformed raw line prices.
SELECT count(*) AS total_rows, count(*) FILTER (WHERE price IS NULL) AS null_prices,
       count(*) FILTER (WHERE price IS NOT NULL AND CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END IS NULL) AS malformed_prices
FROM raw_order_items
