SELECT asin AS product_id, title, price, stars, reviews, isbestseller AS isBestSeller,
       boughtinlastmonth AS boughtInLastMonth, category_name AS category
FROM products JOIN categories ON category_id = id
