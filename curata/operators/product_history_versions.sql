-- Versions with validity intervals from the change log.
WITH one AS (SELECT DISTINCT log_position, product_id, change_type, source_ts, ingested_at,
                       product_category_name, product_weight_g FROM product_changes),
n AS (SELECT *, lead(source_ts) OVER (PARTITION BY product_id ORDER BY log_position) AS valid_to FROM one)
SELECT log_position, product_id, product_category_name, product_weight_g, source_ts AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM n WHERE change_type <> 'DELETE'
