-- Reviews that have an id, as landed.
SELECT * FROM raw_reviews WHERE review_id IS NOT NULL
