SELECT asin AS product_id, title, price, stars, reviews, category_id, isbestseller AS isBestSeller,
       boughtinlastmonth AS boughtInLastMonth
FROM products
