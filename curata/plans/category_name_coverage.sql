-- Raw category names: products, exact lookup match, and the English name of a case- and space-insensitive match.
WITH names AS (SELECT product_category_name, count(DISTINCT product_id) AS products FROM raw_products GROUP BY 1),
folded AS (SELECT lower(trim(category_name)) AS f, min(category_name_english) AS folded_match FROM category_translation GROUP BY 1)
SELECT n.product_category_name AS category_name, n.products,
       EXISTS (SELECT 1 FROM category_translation t WHERE t.category_name = n.product_category_name) AS exact_match,
       folded.folded_match
FROM names n LEFT JOIN folded ON folded.f = lower(trim(n.product_category_name))
