-- Buyers of each cohort of first purchases, by months since.
WITH orders AS (
  SELECT DISTINCT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(left(order_purchase_timestamp, 26) AS TIMESTAMP) END AS purchase_at
  FROM raw_orders),
bought AS (
  SELECT DISTINCT customer_unique_id AS person, CAST(date_trunc('month', purchase_at) AS DATE) AS month
  FROM raw_customers JOIN orders USING (customer_id)
  WHERE customer_unique_id IS NOT NULL AND order_id IS NOT NULL AND purchase_at IS NOT NULL),
cohorts AS (SELECT person, min(month) AS cohort_month FROM bought GROUP BY person),
sizes AS (SELECT cohort_month, count(*) AS cohort_people FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since, count(*) AS buyers,
       any_value(cohort_people) AS cohort_people, count(*) / any_value(cohort_people) AS retention
FROM bought JOIN cohorts USING (person) JOIN sizes USING (cohort_month) GROUP BY 1, 2
