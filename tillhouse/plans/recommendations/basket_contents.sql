-- The products of each numbered basket, with the number of baskets holding each and of all baskets.
-- uses: product_actions
SELECT *, count(*) OVER (PARTITION BY product_id) AS support, max(basket) OVER () AS all_baskets
FROM (SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, event_time::DATE) AS basket, product_id
      FROM product_actions
      WHERE event_type = 'purchase')
