WITH checked AS (
    SELECT [coalesce(asin, '') = '',
            asin IS NOT NULL AND count(*) OVER (PARTITION BY asin) > 1,
            trim(coalesce(title, ''), ' ') = '',
            (stars BETWEEN 0 AND 5) IS NOT TRUE,
            (reviews >= 0 AND boughtinlastmonth >= 0) IS NOT TRUE,
            (isfinite(price) AND price > 0) IS NOT TRUE,
            (category_id IN (SELECT id FROM categories)) IS NOT TRUE] AS fails
    FROM products
), rules AS (
    SELECT unnest(range(1, 9)) AS place,
           unnest(['missing_id', 'repeated_id', 'blank_title', 'bad_stars', 'bad_count', 'no_price',
                   'unknown_category', 'any']) AS rule
)
SELECT rule,
       count(*) FILTER (coalesce(fails[place], list_contains(fails, true))) AS failed_rows,
       count(fails) AS total_rows
FROM rules LEFT JOIN checked ON true
GROUP BY rule
