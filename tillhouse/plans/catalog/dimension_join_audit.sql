WITH p AS (SELECT category_id, count(*) AS n FROM products GROUP BY ALL),
     c AS (SELECT id, count(*) AS n FROM categories GROUP BY ALL)
SELECT coalesce(p.category_id, c.id) AS category_id,
       coalesce(p.n, 0) AS product_rows,
       coalesce(c.n, 0) AS category_rows,
       CASE WHEN p.category_id = c.id THEN p.n * c.n ELSE 0 END AS joined_rows,
       CASE WHEN coalesce(p.category_id, c.id) IS NULL THEN 'null_key'
            WHEN c.n IS NULL THEN 'unknown_category'
            WHEN p.n IS NULL THEN 'unused'
            WHEN c.n > 1 THEN 'multiplied'
            ELSE 'ok' END AS status
FROM p FULL JOIN c ON p.category_id IS NOT DISTINCT FROM c.id
