-- Products of the change log against the landed product table.
WITH latest AS (
  SELECT product_id, max_by(change_type, log_position) AS kind,
         first(product_category_name ORDER BY log_position DESC) AS category,
         first(product_weight_g ORDER BY log_position DESC) AS weight
  FROM product_changes GROUP BY product_id),
logged AS (SELECT *, true AS logged FROM latest WHERE kind <> 'DELETE'),
landed AS (
  SELECT product_id, count(*) AS versions, min(product_category_name) AS landed_category, min(product_weight_g) AS landed_weight
  FROM (SELECT DISTINCT product_id, product_category_name, product_weight_g FROM raw_products WHERE product_id IS NOT NULL)
  GROUP BY product_id),
compared AS (
  SELECT coalesce(g.product_id, d.product_id) AS product_id, versions, logged,
         category IS NOT DISTINCT FROM landed_category AS c,
         weight IS NOT DISTINCT FROM landed_weight
         OR coalesce(CASE WHEN regexp_full_match(trim(weight), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(weight) AS DOUBLE) END = CASE WHEN regexp_full_match(trim(landed_weight), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(landed_weight) AS DOUBLE) END, false) AS w
  FROM logged g FULL JOIN landed d ON g.product_id = d.product_id)
SELECT product_id,
       CASE WHEN versions IS NULL THEN 'only_in_log' WHEN logged IS NULL THEN 'only_landed'
            WHEN versions > 1 THEN 'conflicting' WHEN c AND w THEN 'same' ELSE 'different' END AS state,
       CASE WHEN logged AND versions = 1 THEN c END AS category_agrees,
       CASE WHEN logged AND versions = 1 THEN w END AS weight_agrees
FROM compared
