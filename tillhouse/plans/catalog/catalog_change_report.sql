-- uses: product_facts, exported_products
WITH n AS (
    SELECT asin, min(price) FILTER (isfinite(price) AND price > 0) AS price,
           min(category_id) AS category_id
    FROM exported_products
    WHERE asin IS NOT NULL
    GROUP BY asin
)
SELECT coalesce(n.asin, o.product_id) AS asin,
       CASE WHEN o.product_id IS NULL THEN 'added'
            WHEN n.asin IS NULL THEN 'removed'
            ELSE concat_ws('_and_',
                           CASE WHEN o.price IS DISTINCT FROM n.price THEN 'repriced' END,
                           CASE WHEN o.category_id IS DISTINCT FROM n.category_id THEN 'moved' END)
       END AS change,
       o.price AS old_price, n.price AS new_price,
       o.category_id AS old_category_id, n.category_id AS new_category_id
FROM product_facts o FULL JOIN n ON o.product_id = n.asin
WHERE change <> ''
