-- Rows, distinct rows and replays per landed table.
SELECT 'raw_orders' AS table_name, (SELECT count(*) FROM raw_orders) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)) AS distinct_rows, (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)) AS replayed_rows
UNION ALL
SELECT 'raw_order_items' AS table_name, (SELECT count(*) FROM raw_order_items) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items)) AS distinct_rows, (SELECT count(*) FROM raw_order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items)) AS replayed_rows
UNION ALL
SELECT 'raw_payments' AS table_name, (SELECT count(*) FROM raw_payments) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_payments)) AS distinct_rows, (SELECT count(*) FROM raw_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_payments)) AS replayed_rows
UNION ALL
SELECT 'raw_products' AS table_name, (SELECT count(*) FROM raw_products) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products)) AS distinct_rows, (SELECT count(*) FROM raw_products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products)) AS replayed_rows
UNION ALL
SELECT 'raw_reviews' AS table_name, (SELECT count(*) FROM raw_reviews) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_reviews)) AS distinct_rows, (SELECT count(*) FROM raw_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_reviews)) AS replayed_rows
UNION ALL
SELECT 'raw_customers' AS table_name, (SELECT count(*) FROM raw_customers) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers)) AS distinct_rows, (SELECT count(*) FROM raw_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers)) AS replayed_rows
UNION ALL
SELECT 'raw_geolocation' AS table_name, (SELECT count(*) FROM raw_geolocation) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_geolocation)) AS distinct_rows, (SELECT count(*) FROM raw_geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_geolocation)) AS replayed_rows
UNION ALL
SELECT 'product_changes' AS table_name, (SELECT count(*) FROM product_changes) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM product_changes)) AS distinct_rows, (SELECT count(*) FROM product_changes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_changes)) AS replayed_rows
UNION ALL
SELECT 'category_translation' AS table_name, (SELECT count(*) FROM category_translation) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)) AS distinct_rows, (SELECT count(*) FROM category_translation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)) AS replayed_rows
