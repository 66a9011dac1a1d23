-- Exact counts of the people who bought in the 30 days up to each day, and of those who also did in the 30 before.
WITH bought AS (
  SELECT DISTINCT CAST(purchase_at AS DATE) AS day, customer_unique_id AS person
  FROM (SELECT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(order_purchase_timestamp, 26) AS TIMESTAMP) END AS purchase_at
  FROM raw_orders) JOIN raw_customers USING (customer_id) WHERE purchase_at IS NOT NULL
),
seen AS (
  SELECT DISTINCT d.day, person, d.day - b.day < 30 AS recent
  FROM (SELECT DISTINCT day FROM bought) d JOIN bought b ON b.day <= d.day AND d.day - b.day < 60
),
each AS (SELECT day, person, bool_or(recent) AS now, bool_or(NOT recent) AS before FROM seen GROUP BY day, person)
SELECT day, count(*) FILTER (now) AS people, count(*) FILTER (now AND before) AS returning_people FROM each GROUP BY day
