-- NULL purchase times, prices and amounts over orders left-joined to lines and payments.
SELECT count(*) AS joined_rows,
       count(*) FILTER (WHERE o.purchase_at IS NULL) AS null_purchase_times,
       count(*) FILTER (WHERE i.price IS NULL) AS null_prices,
       count(*) FILTER (WHERE p.amount IS NULL) AS null_amounts
FROM (SELECT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(order_purchase_timestamp, 26) AS TIMESTAMP) END AS purchase_at
  FROM raw_orders) AS o
LEFT JOIN (SELECT order_id, order_item_id, product_id,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(trim(freight_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(freight_value) AS DOUBLE) END AS freight
  FROM raw_order_items) AS i ON o.order_id = i.order_id
LEFT JOIN (SELECT order_id, payment_sequential, payment_type,
         CASE WHEN regexp_full_match(trim(payment_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(payment_value) AS DOUBLE) END AS amount
  FROM raw_payments) AS p ON o.order_id = p.order_id
