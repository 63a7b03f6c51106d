-- uses: product_actions
SELECT user_id, product_id, event_time AS added_at
FROM product_actions
WHERE event_type IN ('add_to_cart', 'remove_from_cart', 'purchase')
QUALIFY event_type = 'add_to_cart'
    AND row_number() OVER (PARTITION BY user_id, product_id
                           ORDER BY event_time DESC, event_type = 'add_to_cart') = 1
