-- uses: decoded_events, product_dimension
WITH offers AS (
    SELECT product_id, min(price) FILTER (isfinite(price) AND price > 0) AS price,
           min(category) AS category
    FROM product_dimension
    GROUP BY product_id
), sales AS (
    SELECT DISTINCT user_id, product_id, event_time, ip_address
    FROM decoded_events
    WHERE event_type = 'purchase' AND event_time IS NOT NULL
)
SELECT event_time::DATE AS event_date, coalesce(category, '(unknown)') AS category,
       count(*) AS purchases, coalesce(sum(price), 0) AS revenue
FROM sales LEFT JOIN offers USING (product_id)
GROUP BY ALL
