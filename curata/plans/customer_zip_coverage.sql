-- Per state: customers and zips without any geolocation point.
WITH c AS (SELECT upper(trim(customer_state)) AS state, lpad(trim(customer_zip_code_prefix), 5, '0') AS zip_code
           FROM raw_customers WHERE customer_id IS NOT NULL),
z AS (SELECT DISTINCT zip_code FROM raw_geolocation WHERE zip_code IS NOT NULL)
SELECT c.state, count(*) AS customers, count(DISTINCT c.zip_code) AS zips,
       count(*) FILTER (WHERE z.zip_code IS NULL) AS unlocated_customers,
       count(DISTINCT CASE WHEN z.zip_code IS NULL THEN c.zip_code END) AS unlocated_zips
FROM c LEFT JOIN z ON c.zip_code = z.zip_code GROUP BY 1
