-- uses: product_actions
WITH outcomes AS (
    SELECT a.product_id, bool_or(b.event_type = 'purchase') AS bought,
           bool_or(b.event_type = 'remove_from_cart') AS taken_out
    FROM product_actions a
    JOIN product_actions b
        ON b.user_id = a.user_id AND b.product_id = a.product_id
        AND b.event_time BETWEEN a.event_time AND a.event_time + INTERVAL 24 HOUR
    WHERE a.event_type = 'add_to_cart'
    GROUP BY a.user_id, a.product_id, a.event_time
)
SELECT product_id, count(*) AS additions, count(*) FILTER (bought) AS purchased,
       count(*) FILTER (taken_out AND NOT bought) AS removed,
       additions - purchased - removed AS abandoned, abandoned / additions AS abandonment_rate
FROM outcomes
GROUP BY product_id
