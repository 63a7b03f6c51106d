-- uses: exported_products
WITH sides AS (
    SELECT false AS is_new, * FROM products
    UNION ALL BY NAME
    SELECT true AS is_new, * FROM exported_products
), names AS (
    SELECT ['stars', 'reviews', 'price', 'listprice', 'boughtinlastmonth'] AS listed
), cells AS (
    SELECT is_new, unnest((SELECT listed FROM names)) AS column_name,
           unnest([stars, reviews, price, listprice, boughtinlastmonth]) AS x
    FROM sides
), shares AS (
    SELECT *,
           count(*) FILTER (NOT is_new) OVER up_to
               / nullif(count(*) FILTER (NOT is_new) OVER whole, 0)
           - count(*) FILTER (is_new) OVER up_to
               / nullif(count(*) FILTER (is_new) OVER whole, 0) AS gap
    FROM cells
    WHERE isfinite(x)
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY x)
)
SELECT column_name,
       count(x) FILTER (NOT is_new) AS old_count, count(x) FILTER (is_new) AS new_count,
       avg(x) FILTER (NOT is_new) AS old_mean, avg(x) FILTER (is_new) AS new_mean,
       max(abs(gap)) AS distance
FROM (SELECT unnest(listed) AS column_name FROM names) LEFT JOIN shares USING (column_name)
GROUP BY column_name
