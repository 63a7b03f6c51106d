SELECT * REPLACE (
    CASE WHEN isfinite(stars) THEN stars END AS stars,
    CASE WHEN isfinite(price) THEN price END AS price,
    CASE WHEN isfinite(listprice) THEN listprice END AS listprice
)
FROM products
