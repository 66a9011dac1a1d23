-- at 2025-01-01T06:00:00Z: latest event time per source and a 24-hour verdict.
SELECT 'raw_orders' AS table_name, max(CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(order_purchase_timestamp, 26) AS TIMESTAMP) END) AS latest, (epoch_us(TIMESTAMP '2025-01-01 06:00:00') - epoch_us(max(CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(order_purchase_timestamp, 26) AS TIMESTAMP) END))) / 3600000000.0 AS lag_hours, coalesce((epoch_us(TIMESTAMP '2025-01-01 06:00:00') - epoch_us(max(CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(order_purchase_timestamp, 26) AS TIMESTAMP) END))) / 3600000000.0 <= 24, false) AS fresh FROM raw_orders
UNION ALL
SELECT 'raw_reviews' AS table_name, max(CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(review_creation_date AS TIMESTAMP) END) AS latest, (epoch_us(TIMESTAMP '2025-01-01 06:00:00') - epoch_us(max(CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(review_creation_date AS TIMESTAMP) END))) / 3600000000.0 AS lag_hours, coalesce((epoch_us(TIMESTAMP '2025-01-01 06:00:00') - epoch_us(max(CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(review_creation_date AS TIMESTAMP) END))) / 3600000000.0 <= 24, false) AS fresh FROM raw_reviews
UNION ALL
SELECT 'product_changes' AS table_name, max(ingested_at) AS latest, (epoch_us(TIMESTAMP '2025-01-01 06:00:00') - epoch_us(max(ingested_at))) / 3600000000.0 AS lag_hours, coalesce((epoch_us(TIMESTAMP '2025-01-01 06:00:00') - epoch_us(max(ingested_at))) / 3600000000.0 <= 24, false) AS fresh FROM product_changes
