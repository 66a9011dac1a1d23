-- Per order: exact line cost against exact amount paid.
WITH ids AS (SELECT DISTINCT order_id FROM raw_orders WHERE order_id IS NOT NULL),
lines AS (SELECT DISTINCT order_id, order_item_id, product_id,
                 CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(price) AS DECIMAL(38,10)) END AS price,
                 CASE WHEN regexp_full_match(trim(freight_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(freight_value) AS DECIMAL(38,10)) END AS freight
          FROM raw_order_items WHERE order_id IS NOT NULL),
it AS (SELECT order_id, count(*) AS line_rows, sum(CASE WHEN price IS NOT NULL THEN price + coalesce(freight, 0) END) AS s FROM lines GROUP BY order_id),
pays AS (SELECT DISTINCT order_id, payment_sequential, payment_type,
                CASE WHEN regexp_full_match(trim(payment_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(payment_value) AS DECIMAL(38,10)) END AS amount
         FROM raw_payments WHERE order_id IS NOT NULL),
pt AS (SELECT order_id, count(*) AS payment_rows, sum(amount) AS s FROM pays GROUP BY order_id),
r AS (
  SELECT ids.order_id, CAST(round(coalesce(it.s, 0), 2) AS DECIMAL(18,2)) AS items_total,
         CAST(round(coalesce(pt.s, 0), 2) AS DECIMAL(18,2)) AS paid_total, it.line_rows, pt.payment_rows
  FROM ids LEFT JOIN it ON ids.order_id = it.order_id LEFT JOIN pt ON ids.order_id = pt.order_id
)
SELECT order_id, items_total, paid_total, CAST(paid_total - items_total AS DECIMAL(18,2)) AS difference,
       CASE WHEN line_rows IS NULL THEN 'no_items' WHEN payment_rows IS NULL THEN 'no_payment'
            WHEN abs(paid_total - items_total) <= 0.01 THEN 'match' ELSE 'mismatch' END AS status
FROM r
