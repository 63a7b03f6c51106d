-- One price and one category per product.
SELECT asin AS product_id,
       min(price) FILTER (isfinite(price) AND price > 0) AS price,
       min(category_id) AS category_id
FROM products
WHERE asin IS NOT NULL
GROUP BY asin
