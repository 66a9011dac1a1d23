-- Words of reviews with their share of low scores over the usual one.
WITH reviews AS (
  SELECT DISTINCT review_id, order_id, review_comment_title AS title, review_comment_message AS message,
         CASE WHEN regexp_full_match(trim(review_score), '[+-]?[0-9]+') THEN TRY_CAST(trim(review_score) AS INT) END AS score,
         CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(review_creation_date AS TIMESTAMP) END AS created
  FROM raw_reviews),
terms AS (
  SELECT score <= 2 AS low, list_distinct(list_concat(
           regexp_extract_all(lower(coalesce(title, '')), '\p{L}[\p{L}\p{M}]*'),
           regexp_extract_all(lower(coalesce(message, '')), '\p{L}[\p{L}\p{M}]*'))) AS words
  FROM reviews WHERE score IS NOT NULL),
usual AS (SELECT avg(CAST(low AS INT)) AS share FROM terms WHERE len(words) > 0)
SELECT term, count(*) AS reviews, count(*) FILTER (low) AS low_reviews,
       count(*) FILTER (low) / count(*) / nullif((SELECT share FROM usual), 0) AS lift
FROM (SELECT low, unnest(words) AS term FROM terms) GROUP BY term
