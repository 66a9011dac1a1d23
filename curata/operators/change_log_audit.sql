-- Health of the inventory change log.
WITH one AS (SELECT DISTINCT log_position, product_id, change_type, source_ts, ingested_at,
                       product_category_name, product_weight_g FROM product_changes),
fi AS (SELECT product_id, min(log_position) AS first_insert FROM one WHERE change_type = 'INSERT' GROUP BY 1)
SELECT (SELECT count(*) FROM product_changes) AS rows, count(*) AS changes,
       (SELECT count(*) FROM product_changes) - count(*) AS replayed_rows,
       count(*) FILTER (WHERE ingested_at - source_ts > INTERVAL 24 HOUR) AS late_changes,
       count(*) FILTER (WHERE change_type = 'DELETE') AS deletes,
       count(DISTINCT one.product_id) AS products,
       count(*) FILTER (WHERE change_type = 'UPDATE' AND (fi.first_insert IS NULL OR fi.first_insert > one.log_position)) AS updates_without_insert
FROM one LEFT JOIN fi ON one.product_id = fi.product_id
