-- uses: basket_contents
SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT
           AS rank,
       b.product_id AS partner_id, count(*) AS shared_baskets, count(*) / a.support AS confidence,
       confidence * a.all_baskets / b.support AS lift
FROM basket_contents a
JOIN basket_contents b ON a.basket = b.basket AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support, a.all_baskets
HAVING count(*) >= 2
QUALIFY rank <= 5
