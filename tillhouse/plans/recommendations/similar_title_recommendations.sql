WITH titles AS (
    SELECT asin, min(category_id) AS category_id,
           list_distinct(list_transform(regexp_extract_all(min(title), '[A-Za-z0-9]+'),
                                        lambda word: lower(word))) AS words
    FROM products
    WHERE asin IS NOT NULL
    GROUP BY asin
), listed AS (
    SELECT asin, category_id, len(words) AS size, unnest(words) AS word FROM titles
), compared AS (
    SELECT a.asin, b.asin AS similar_asin, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM listed a JOIN listed b USING (category_id, word)
    WHERE a.asin <> b.asin
    GROUP BY a.asin, b.asin, a.size, b.size
)
SELECT asin,
       row_number() OVER (PARTITION BY asin ORDER BY similarity DESC, similar_asin)::INT AS rank,
       similar_asin, similarity
FROM compared
WHERE similarity >= 0.5
QUALIFY rank <= 5
