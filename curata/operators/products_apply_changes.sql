-- Current products: latest change per product wins, deletes remove.
WITH one AS (SELECT DISTINCT log_position, product_id, change_type, source_ts, ingested_at,
                       product_category_name, product_weight_g FROM product_changes),
latest AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY log_position DESC) AS rn FROM one )
SELECT product_id, product_category_name, product_weight_g, source_ts AS last_change_at, log_position
FROM latest WHERE rn = 1 AND change_type <> 'DELETE'
