-- uses: event_history
SELECT event_time::DATE AS event_date, product_id, count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'add_to_cart') AS carts,
       count(*) FILTER (event_type = 'purchase') AS purchases, count(DISTINCT user_id) AS visitors
FROM (SELECT DISTINCT * FROM event_history)
WHERE product_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
