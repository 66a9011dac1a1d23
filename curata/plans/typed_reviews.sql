-- Reviews with an integer score and a whole-second creation time.
SELECT review_id, order_id, CASE WHEN regexp_full_match(trim(review_score), '[+-]?[0-9]+') THEN TRY_CAST(trim(review_score) AS INTEGER) END AS score,
         review_comment_title, review_comment_message,
         CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(review_creation_date AS TIMESTAMP) END AS creation_date
  FROM raw_reviews
