-- Distinct raw orders.
SELECT DISTINCT * FROM raw_orders
