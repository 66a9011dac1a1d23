-- Orphan rows and keys per Raw foreign key.
SELECT *, orphan_rows = 0 AS passed FROM (
SELECT 'raw_order_items' AS child_table, 'order_id' AS child_column, 'raw_orders' AS parent_table, count(*) AS checked_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM raw_orders p WHERE p.order_id = c.order_id)) AS orphan_rows, count(DISTINCT CASE WHEN NOT EXISTS (SELECT 1 FROM raw_orders p WHERE p.order_id = c.order_id) THEN c.order_id END) AS orphan_keys FROM raw_order_items c WHERE c.order_id IS NOT NULL
UNION ALL
SELECT 'raw_payments' AS child_table, 'order_id' AS child_column, 'raw_orders' AS parent_table, count(*) AS checked_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM raw_orders p WHERE p.order_id = c.order_id)) AS orphan_rows, count(DISTINCT CASE WHEN NOT EXISTS (SELECT 1 FROM raw_orders p WHERE p.order_id = c.order_id) THEN c.order_id END) AS orphan_keys FROM raw_payments c WHERE c.order_id IS NOT NULL
UNION ALL
SELECT 'raw_reviews' AS child_table, 'order_id' AS child_column, 'raw_orders' AS parent_table, count(*) AS checked_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM raw_orders p WHERE p.order_id = c.order_id)) AS orphan_rows, count(DISTINCT CASE WHEN NOT EXISTS (SELECT 1 FROM raw_orders p WHERE p.order_id = c.order_id) THEN c.order_id END) AS orphan_keys FROM raw_reviews c WHERE c.order_id IS NOT NULL
UNION ALL
SELECT 'raw_order_items' AS child_table, 'product_id' AS child_column, 'raw_products' AS parent_table, count(*) AS checked_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = c.product_id)) AS orphan_rows, count(DISTINCT CASE WHEN NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = c.product_id) THEN c.product_id END) AS orphan_keys FROM raw_order_items c WHERE c.product_id IS NOT NULL
UNION ALL
SELECT 'raw_orders' AS child_table, 'customer_id' AS child_column, 'raw_customers' AS parent_table, count(*) AS checked_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM raw_customers p WHERE p.customer_id = c.customer_id)) AS orphan_rows, count(DISTINCT CASE WHEN NOT EXISTS (SELECT 1 FROM raw_customers p WHERE p.customer_id = c.customer_id) THEN c.customer_id END) AS orphan_keys FROM raw_orders c WHERE c.customer_id IS NOT NULL
) AS r
