-- Geolocation with exact decimal coordinates.
SELECT zip_code, CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(lat) AS DECIMAL(38,18)) END AS latitude, CASE WHEN regexp_full_match(trim(lng), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(lng) AS DECIMAL(38,18)) END AS longitude, city, state FROM raw_geolocation
