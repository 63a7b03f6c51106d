-- uses: basket_contents
WITH antecedents AS (
    SELECT *, count(*) OVER (PARTITION BY antecedent) AS holding
    FROM (SELECT basket, [product_id] AS antecedent FROM basket_contents
          UNION ALL
          SELECT a.basket, [a.product_id, b.product_id]
          FROM basket_contents a
          JOIN basket_contents b ON a.basket = b.basket AND a.product_id < b.product_id)
    QUALIFY holding >= 3
)
SELECT antecedent, product_id AS consequent, count(*) AS baskets, count(*) / holding AS confidence,
       confidence * all_baskets / support AS lift
FROM antecedents JOIN basket_contents USING (basket)
WHERE NOT list_contains(antecedent, product_id)
GROUP BY antecedent, product_id, holding, support, all_baskets
HAVING baskets >= 3 AND confidence >= 0.2
