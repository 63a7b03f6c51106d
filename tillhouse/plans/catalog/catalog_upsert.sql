-- uses: exported_products
WITH winners AS (
    SELECT * EXCLUDE (record_no, problem)
    FROM exported_products
    WHERE problem IS NULL AND asin IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY asin)
)
SELECT * FROM products ANTI JOIN winners USING (asin)
UNION ALL
SELECT * FROM winners
