-- Natural-key presence and uniqueness per table.
SELECT 'raw_orders' AS table_name, 'order_id' AS key_columns, (SELECT count(*) FROM raw_orders) AS rows, (SELECT count(*) FROM raw_orders WHERE order_id IS NULL) AS null_keys, (SELECT count(*) FROM (SELECT DISTINCT order_id FROM raw_orders WHERE order_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL) GROUP BY order_id HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_id,order_item_id' AS key_columns, (SELECT count(*) FROM raw_order_items) AS rows, (SELECT count(*) FROM raw_order_items WHERE order_id IS NULL OR order_item_id IS NULL) AS null_keys, (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM (SELECT order_id, order_item_id FROM (SELECT DISTINCT * FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL) GROUP BY order_id, order_item_id HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'raw_payments' AS table_name, 'order_id,payment_sequential' AS key_columns, (SELECT count(*) FROM raw_payments) AS rows, (SELECT count(*) FROM raw_payments WHERE order_id IS NULL OR payment_sequential IS NULL) AS null_keys, (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM raw_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM (SELECT order_id, payment_sequential FROM (SELECT DISTINCT * FROM raw_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL) GROUP BY order_id, payment_sequential HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'raw_products' AS table_name, 'product_id' AS key_columns, (SELECT count(*) FROM raw_products) AS rows, (SELECT count(*) FROM raw_products WHERE product_id IS NULL) AS null_keys, (SELECT count(*) FROM (SELECT DISTINCT product_id FROM raw_products WHERE product_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM raw_products WHERE product_id IS NOT NULL) GROUP BY product_id HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'raw_reviews' AS table_name, 'review_id' AS key_columns, (SELECT count(*) FROM raw_reviews) AS rows, (SELECT count(*) FROM raw_reviews WHERE review_id IS NULL) AS null_keys, (SELECT count(*) FROM (SELECT DISTINCT review_id FROM raw_reviews WHERE review_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM (SELECT review_id FROM (SELECT DISTINCT * FROM raw_reviews WHERE review_id IS NOT NULL) GROUP BY review_id HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_id' AS key_columns, (SELECT count(*) FROM raw_customers) AS rows, (SELECT count(*) FROM raw_customers WHERE customer_id IS NULL) AS null_keys, (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM raw_customers WHERE customer_id IS NOT NULL) GROUP BY customer_id HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'category_translation' AS table_name, 'category_name' AS key_columns, (SELECT count(*) FROM category_translation) AS rows, (SELECT count(*) FROM category_translation WHERE category_name IS NULL) AS null_keys, (SELECT count(*) FROM (SELECT DISTINCT category_name FROM category_translation WHERE category_name IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM (SELECT category_name FROM (SELECT DISTINCT * FROM category_translation WHERE category_name IS NOT NULL) GROUP BY category_name HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'product_changes' AS table_name, 'log_position' AS key_columns, (SELECT count(*) FROM product_changes) AS rows, (SELECT count(*) FROM product_changes WHERE log_position IS NULL) AS null_keys, (SELECT count(*) FROM (SELECT DISTINCT log_position FROM product_changes WHERE log_position IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM (SELECT log_position FROM (SELECT DISTINCT * FROM product_changes WHERE log_position IS NOT NULL) GROUP BY log_position HAVING count(*) >= 2)) AS conflicting_keys
