-- Payments with a numeric amount.
SELECT order_id, payment_sequential, payment_type,
         CASE WHEN regexp_full_match(trim(payment_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(payment_value) AS DOUBLE) END AS amount
  FROM raw_payments
