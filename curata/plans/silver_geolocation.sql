-- Geolocation unchanged.
SELECT zip_code, lat, lng, city, state FROM raw_geolocation
