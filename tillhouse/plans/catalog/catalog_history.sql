-- uses: product_facts, catalog_change_report
SELECT product_id AS asin, price, category_id, 'added' AS change, 1 AS valid_from,
       CASE WHEN product_id IN (SELECT asin FROM catalog_change_report) THEN 2 END AS valid_until
FROM product_facts
UNION ALL
SELECT asin, new_price, new_category_id, change, 2, NULL
FROM catalog_change_report
WHERE change <> 'removed'
