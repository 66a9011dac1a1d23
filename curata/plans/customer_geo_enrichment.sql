-- Customers with their zip centroid.
SELECT c.customer_id, c.customer_unique_id, lpad(trim(c.customer_zip_code_prefix), 5, '0') AS zip_code, z.latitude, z.longitude
FROM raw_customers c LEFT JOIN (SELECT zip_code, count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lat) AS DECIMAL(38,18)) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(lng), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lng) AS DECIMAL(38,18)) END IS NOT NULL) AS points,
       CAST(CAST(sum(CASE WHEN CASE WHEN regexp_full_match(trim(lng), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lng) AS DECIMAL(38,18)) END IS NOT NULL THEN CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lat) AS DECIMAL(38,18)) END END) AS VARCHAR) AS DOUBLE)
         / CAST(count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lat) AS DECIMAL(38,18)) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(lng), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lng) AS DECIMAL(38,18)) END IS NOT NULL) AS DOUBLE) AS latitude,
       CAST(CAST(sum(CASE WHEN CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lat) AS DECIMAL(38,18)) END IS NOT NULL THEN CASE WHEN regexp_full_match(trim(lng), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lng) AS DECIMAL(38,18)) END END) AS VARCHAR) AS DOUBLE)
         / CAST(count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lat) AS DECIMAL(38,18)) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(lng), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lng) AS DECIMAL(38,18)) END IS NOT NULL) AS DOUBLE) AS longitude
FROM raw_geolocation GROUP BY zip_code) AS z ON z.zip_code = lpad(trim(c.customer_zip_code_prefix), 5, '0')
WHERE c.customer_id IS NOT NULL
