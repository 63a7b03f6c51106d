-- uses: exported_products, exported_categories
SELECT asin AS product_id, title, price, stars, reviews, isbestseller AS isBestSeller,
       boughtinlastmonth AS boughtInLastMonth, category_name AS category
FROM exported_products JOIN exported_categories ON category_id = id
