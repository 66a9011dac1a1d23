-- Nulls, empty strings, malformed values and distinct values per Raw column.
SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS nulls, count(*) FILTER (WHERE order_id = '') AS empty, 0 AS malformed, count(DISTINCT order_id) AS distinct_values FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS nulls, count(*) FILTER (WHERE customer_id = '') AS empty, 0 AS malformed, count(DISTINCT customer_id) AS distinct_values FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_status IS NULL) AS nulls, count(*) FILTER (WHERE order_status = '') AS empty, 0 AS malformed, count(DISTINCT order_status) AS distinct_values FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_purchase_timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS nulls, count(*) FILTER (WHERE order_purchase_timestamp = '') AS empty, count(*) FILTER (WHERE order_purchase_timestamp IS NOT NULL AND order_purchase_timestamp <> '' AND CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(order_purchase_timestamp, 26) AS TIMESTAMP) END IS NULL) AS malformed, count(DISTINCT order_purchase_timestamp) AS distinct_values FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_approved_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_approved_at IS NULL) AS nulls, count(*) FILTER (WHERE order_approved_at = '') AS empty, count(*) FILTER (WHERE order_approved_at IS NOT NULL AND order_approved_at <> '' AND CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(order_approved_at, 26) AS TIMESTAMP) END IS NULL) AS malformed, count(DISTINCT order_approved_at) AS distinct_values FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS nulls, count(*) FILTER (WHERE order_estimated_delivery_date = '') AS empty, count(*) FILTER (WHERE order_estimated_delivery_date IS NOT NULL AND order_estimated_delivery_date <> '' AND CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(order_estimated_delivery_date, 26) AS TIMESTAMP) END IS NULL) AS malformed, count(DISTINCT order_estimated_delivery_date) AS distinct_values FROM raw_orders
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS nulls, count(*) FILTER (WHERE order_id = '') AS empty, 0 AS malformed, count(DISTINCT order_id) AS distinct_values FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_item_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_item_id IS NULL) AS nulls, 0 AS empty, 0 AS malformed, count(DISTINCT order_item_id) AS distinct_values FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_id IS NULL) AS nulls, count(*) FILTER (WHERE product_id = '') AS empty, 0 AS malformed, count(DISTINCT product_id) AS distinct_values FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'seller_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE seller_id IS NULL) AS nulls, count(*) FILTER (WHERE seller_id = '') AS empty, 0 AS malformed, count(DISTINCT seller_id) AS distinct_values FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE price IS NULL) AS nulls, count(*) FILTER (WHERE price = '') AS empty, count(*) FILTER (WHERE price IS NOT NULL AND price <> '' AND CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END IS NULL) AS malformed, count(DISTINCT price) AS distinct_values FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'freight_value' AS column_name, count(*) AS rows, count(*) FILTER (WHERE freight_value IS NULL) AS nulls, count(*) FILTER (WHERE freight_value = '') AS empty, count(*) FILTER (WHERE freight_value IS NOT NULL AND freight_value <> '' AND CASE WHEN regexp_full_match(trim(freight_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(freight_value) AS DOUBLE) END IS NULL) AS malformed, count(DISTINCT freight_value) AS distinct_values FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'shipping_limit_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE shipping_limit_date IS NULL) AS nulls, count(*) FILTER (WHERE shipping_limit_date = '') AS empty, count(*) FILTER (WHERE shipping_limit_date IS NOT NULL AND shipping_limit_date <> '' AND CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(shipping_limit_date, 26) AS TIMESTAMP) END IS NULL) AS malformed, count(DISTINCT shipping_limit_date) AS distinct_values FROM raw_order_items
UNION ALL
SELECT 'raw_payments' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS nulls, count(*) FILTER (WHERE order_id = '') AS empty, 0 AS malformed, count(DISTINCT order_id) AS distinct_values FROM raw_payments
UNION ALL
SELECT 'raw_payments' AS table_name, 'payment_sequential' AS column_name, count(*) AS rows, count(*) FILTER (WHERE payment_sequential IS NULL) AS nulls, 0 AS empty, 0 AS malformed, count(DISTINCT payment_sequential) AS distinct_values FROM raw_payments
UNION ALL
SELECT 'raw_payments' AS table_name, 'payment_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE payment_type IS NULL) AS nulls, count(*) FILTER (WHERE payment_type = '') AS empty, 0 AS malformed, count(DISTINCT payment_type) AS distinct_values FROM raw_payments
UNION ALL
SELECT 'raw_payments' AS table_name, 'payment_installments' AS column_name, count(*) AS rows, count(*) FILTER (WHERE payment_installments IS NULL) AS nulls, 0 AS empty, 0 AS malformed, count(DISTINCT payment_installments) AS distinct_values FROM raw_payments
UNION ALL
SELECT 'raw_payments' AS table_name, 'payment_value' AS column_name, count(*) AS rows, count(*) FILTER (WHERE payment_value IS NULL) AS nulls, count(*) FILTER (WHERE payment_value = '') AS empty, count(*) FILTER (WHERE payment_value IS NOT NULL AND payment_value <> '' AND CASE WHEN regexp_full_match(trim(payment_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(payment_value) AS DOUBLE) END IS NULL) AS malformed, count(DISTINCT payment_value) AS distinct_values FROM raw_payments
UNION ALL
SELECT 'raw_products' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_id IS NULL) AS nulls, count(*) FILTER (WHERE product_id = '') AS empty, 0 AS malformed, count(DISTINCT product_id) AS distinct_values FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_category_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_category_name IS NULL) AS nulls, count(*) FILTER (WHERE product_category_name = '') AS empty, 0 AS malformed, count(DISTINCT product_category_name) AS distinct_values FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_weight_g' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_weight_g IS NULL) AS nulls, count(*) FILTER (WHERE product_weight_g = '') AS empty, count(*) FILTER (WHERE product_weight_g IS NOT NULL AND product_weight_g <> '' AND CASE WHEN regexp_full_match(trim(product_weight_g), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(product_weight_g) AS DOUBLE) END IS NULL) AS malformed, count(DISTINCT product_weight_g) AS distinct_values FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_photos_qty' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_photos_qty IS NULL) AS nulls, 0 AS empty, 0 AS malformed, count(DISTINCT product_photos_qty) AS distinct_values FROM raw_products
UNION ALL
SELECT 'raw_reviews' AS table_name, 'review_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE review_id IS NULL) AS nulls, count(*) FILTER (WHERE review_id = '') AS empty, 0 AS malformed, count(DISTINCT review_id) AS distinct_values FROM raw_reviews
UNION ALL
SELECT 'raw_reviews' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS nulls, count(*) FILTER (WHERE order_id = '') AS empty, 0 AS malformed, count(DISTINCT order_id) AS distinct_values FROM raw_reviews
UNION ALL
SELECT 'raw_reviews' AS table_name, 'review_score' AS column_name, count(*) AS rows, count(*) FILTER (WHERE review_score IS NULL) AS nulls, count(*) FILTER (WHERE review_score = '') AS empty, count(*) FILTER (WHERE review_score IS NOT NULL AND review_score <> '' AND CASE WHEN regexp_full_match(trim(review_score), '[+-]?[0-9]+') THEN TRY_CAST(trim(review_score) AS INTEGER) END IS NULL) AS malformed, count(DISTINCT review_score) AS distinct_values FROM raw_reviews
UNION ALL
SELECT 'raw_reviews' AS table_name, 'review_comment_title' AS column_name, count(*) AS rows, count(*) FILTER (WHERE review_comment_title IS NULL) AS nulls, count(*) FILTER (WHERE review_comment_title = '') AS empty, 0 AS malformed, count(DISTINCT review_comment_title) AS distinct_values FROM raw_reviews
UNION ALL
SELECT 'raw_reviews' AS table_name, 'review_comment_message' AS column_name, count(*) AS rows, count(*) FILTER (WHERE review_comment_message IS NULL) AS nulls, count(*) FILTER (WHERE review_comment_message = '') AS empty, 0 AS malformed, count(DISTINCT review_comment_message) AS distinct_values FROM raw_reviews
UNION ALL
SELECT 'raw_reviews' AS table_name, 'review_creation_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE review_creation_date IS NULL) AS nulls, count(*) FILTER (WHERE review_creation_date = '') AS empty, count(*) FILTER (WHERE review_creation_date IS NOT NULL AND review_creation_date <> '' AND CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(review_creation_date, 26) AS TIMESTAMP) END IS NULL) AS malformed, count(DISTINCT review_creation_date) AS distinct_values FROM raw_reviews
UNION ALL
SELECT 'raw_reviews' AS table_name, 'review_answer_timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS nulls, count(*) FILTER (WHERE review_answer_timestamp = '') AS empty, count(*) FILTER (WHERE review_answer_timestamp IS NOT NULL AND review_answer_timestamp <> '' AND CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(review_answer_timestamp, 26) AS TIMESTAMP) END IS NULL) AS malformed, count(DISTINCT review_answer_timestamp) AS distinct_values FROM raw_reviews
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS nulls, count(*) FILTER (WHERE customer_id = '') AS empty, 0 AS malformed, count(DISTINCT customer_id) AS distinct_values FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_unique_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_unique_id IS NULL) AS nulls, count(*) FILTER (WHERE customer_unique_id = '') AS empty, 0 AS malformed, count(DISTINCT customer_unique_id) AS distinct_values FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS nulls, count(*) FILTER (WHERE customer_zip_code_prefix = '') AS empty, 0 AS malformed, count(DISTINCT customer_zip_code_prefix) AS distinct_values FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_city IS NULL) AS nulls, count(*) FILTER (WHERE customer_city = '') AS empty, 0 AS malformed, count(DISTINCT customer_city) AS distinct_values FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_state' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_state IS NULL) AS nulls, count(*) FILTER (WHERE customer_state = '') AS empty, 0 AS malformed, count(DISTINCT customer_state) AS distinct_values FROM raw_customers
UNION ALL
SELECT 'raw_geolocation' AS table_name, 'zip_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE zip_code IS NULL) AS nulls, count(*) FILTER (WHERE zip_code = '') AS empty, 0 AS malformed, count(DISTINCT zip_code) AS distinct_values FROM raw_geolocation
UNION ALL
SELECT 'raw_geolocation' AS table_name, 'lat' AS column_name, count(*) AS rows, count(*) FILTER (WHERE lat IS NULL) AS nulls, count(*) FILTER (WHERE lat = '') AS empty, count(*) FILTER (WHERE lat IS NOT NULL AND lat <> '' AND CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(lat) AS DOUBLE) END IS NULL) AS malformed, count(DISTINCT lat) AS distinct_values FROM raw_geolocation
UNION ALL
SELECT 'raw_geolocation' AS table_name, 'lng' AS column_name, count(*) AS rows, count(*) FILTER (WHERE lng IS NULL) AS nulls, count(*) FILTER (WHERE lng = '') AS empty, count(*) FILTER (WHERE lng IS NOT NULL AND lng <> '' AND CASE WHEN regexp_full_match(trim(lng), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(lng) AS DOUBLE) END IS NULL) AS malformed, count(DISTINCT lng) AS distinct_values FROM raw_geolocation
UNION ALL
SELECT 'raw_geolocation' AS table_name, 'city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE city IS NULL) AS nulls, count(*) FILTER (WHERE city = '') AS empty, 0 AS malformed, count(DISTINCT city) AS distinct_values FROM raw_geolocation
UNION ALL
SELECT 'raw_geolocation' AS table_name, 'state' AS column_name, count(*) AS rows, count(*) FILTER (WHERE state IS NULL) AS nulls, count(*) FILTER (WHERE state = '') AS empty, 0 AS malformed, count(DISTINCT state) AS distinct_values FROM raw_geolocation
