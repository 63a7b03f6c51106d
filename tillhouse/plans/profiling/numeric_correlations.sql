WITH names(position, name) AS (
    VALUES (1, 'stars'), (2, 'reviews'), (3, 'price'), (4, 'listprice'), (5, 'boughtinlastmonth')
), pairs AS (
    SELECT a.name AS left_column, b.name AS right_column, a.position AS i, b.position AS j
    FROM names a JOIN names b ON a.position < b.position
), used AS (
    SELECT i, j, numbers[i] + 0 AS x, numbers[j] + 0 AS y
    FROM pairs,
         (SELECT [stars, reviews, price, listprice, boughtinlastmonth] AS numbers FROM products)
    WHERE isfinite(x) AND isfinite(y)
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY i, j ORDER BY x)
               + count(*) OVER (PARTITION BY i, j, x) / 2 AS rx,
           rank() OVER (PARTITION BY i, j ORDER BY y)
               + count(*) OVER (PARTITION BY i, j, y) / 2 AS ry
    FROM used
)
SELECT left_column, right_column, count(x) AS row_count,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(min(x) < max(x) AND min(y) < max(y), corr(rx, ry), NULL) AS spearman
FROM pairs LEFT JOIN ranked USING (i, j)
GROUP BY left_column, right_column
