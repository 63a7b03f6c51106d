-- uses: catalog_upsert, csv_fields
WITH renamed AS (
    SELECT try_cast(regexp_extract(fields[1], '^[+-]?\d+$') AS BIGINT) AS id,
           fields[2] AS category_name
    FROM csv_fields
    WHERE table_name = 'categories' AND len(fields) = 2 AND id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY id)
)
SELECT asin AS product_id, title, price, stars, reviews, isbestseller AS isBestSeller,
       boughtinlastmonth AS boughtInLastMonth, category_name AS category
FROM catalog_upsert
JOIN (SELECT * FROM categories ANTI JOIN renamed USING (id) UNION ALL SELECT * FROM renamed)
  ON category_id = id
