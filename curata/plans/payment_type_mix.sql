-- Payments, orders and amount per payment type with its share.
WITH p AS (SELECT DISTINCT * FROM (SELECT order_id, payment_sequential, payment_type,
         CASE WHEN regexp_full_match(trim(payment_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(payment_value) AS DOUBLE) END AS amount
  FROM raw_payments) AS a),
t AS (SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
              coalesce(sum(TRY_CAST(amount AS DECIMAL(38,10))), 0) AS exact_amount FROM p GROUP BY 1)
SELECT payment_type, payments, orders, CAST(CAST(exact_amount AS VARCHAR) AS DOUBLE) AS total_amount,
       CASE WHEN sum(exact_amount) OVER () <> 0
            THEN CAST(CAST(exact_amount AS VARCHAR) AS DOUBLE) / CAST(CAST(sum(exact_amount) OVER () AS VARCHAR) AS DOUBLE) END AS amount_share
FROM t
