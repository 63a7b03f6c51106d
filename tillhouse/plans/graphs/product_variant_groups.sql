WITH RECURSIVE shared AS (
    SELECT *
    FROM (SELECT asin, 'title' AS kind, title AS value FROM products
          UNION
          SELECT asin, 'image', imgurl FROM products)
    WHERE asin IS NOT NULL AND value <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, value) <= 20
), links AS (
    SELECT DISTINCT a.asin AS one, b.asin AS other FROM shared a JOIN shared b USING (kind, value)
), reach(asin, reached) AS (
    SELECT asin, asin FROM products WHERE asin IS NOT NULL
    UNION
    SELECT other, reached FROM reach JOIN links ON one = asin WHERE reached < other
)
SELECT asin, min(reached) AS group_id, count(*) OVER (PARTITION BY min(reached)) AS group_size
FROM reach
GROUP BY asin
