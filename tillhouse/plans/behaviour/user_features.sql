-- uses: event_history, product_facts
WITH known AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM event_history) LEFT JOIN product_facts USING (product_id)
    WHERE user_id IS NOT NULL AND event_time < TIMESTAMP '2024-02-19'
), favourites AS (
    SELECT user_id, category_id AS top_category_id
    FROM known
    WHERE event_type = 'view' AND category_id IS NOT NULL
    GROUP BY user_id, category_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) = 1
)
SELECT user_id, count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'add_to_cart') AS carts,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       count(DISTINCT event_time::DATE) AS active_days,
       (DATE '2024-02-19' - max(event_time::DATE))::INT AS recency_days,
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS spend, top_category_id
FROM known LEFT JOIN favourites USING (user_id)
GROUP BY user_id, top_category_id
