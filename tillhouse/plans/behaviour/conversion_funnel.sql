-- uses: product_actions, product_facts
WITH viewed AS (
    SELECT *, min(event_time) FILTER (event_type = 'view') OVER (PARTITION BY user_id, product_id)
        AS viewed_at
    FROM product_actions
), pairs AS (
    SELECT product_id, min(event_time) FILTER (event_type = 'add_to_cart') AS carted_at,
           max(event_time) FILTER (event_type = 'purchase') AS last_bought_at
    FROM viewed
    WHERE event_time BETWEEN viewed_at AND viewed_at + INTERVAL 168 HOUR
    GROUP BY user_id, product_id
)
SELECT category_id, count(*) AS viewed, count(carted_at) AS carted,
       count(*) FILTER (last_bought_at >= carted_at) AS purchased,
       purchased / count(*) AS conversion
FROM pairs LEFT JOIN product_facts USING (product_id)
GROUP BY category_id
