-- The stored snapshot equals the source table.
SELECT * FROM raw_order_items
