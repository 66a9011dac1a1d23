-- Row counts of the orders, order-line and payment Silver views.
SELECT (SELECT count(*) FROM raw_orders) AS total_orders,
       (SELECT count(*) FROM raw_order_items) AS total_items,
       (SELECT count(*) FROM raw_payments) AS total_payments
