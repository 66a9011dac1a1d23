-- Orders with a parsed purchase time.
SELECT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(order_purchase_timestamp, 26) AS TIMESTAMP) END AS purchase_at
  FROM raw_orders
