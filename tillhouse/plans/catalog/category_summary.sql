-- uses: category_names
SELECT category_id, category, count(*) AS listings, count(*) FILTER (isbestseller) AS best_sellers,
       quantile_cont(price, 0.5) FILTER (priced) AS median_price,
       avg(1 - price / nullif(listprice, 0))
           FILTER (priced AND isfinite(listprice) AND listprice > price) AS mean_discount,
       avg(stars) FILTER (stars > 0 AND stars <= 5) AS mean_stars,
       coalesce(sum(price * boughtinlastmonth) FILTER (priced AND boughtinlastmonth > 0), 0)
           AS monthly_revenue
FROM (SELECT DISTINCT *, isfinite(price) AND price > 0 AS priced FROM products)
JOIN category_names USING (category_id)
GROUP BY category_id, category
