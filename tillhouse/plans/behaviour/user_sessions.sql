-- uses: event_history
WITH marked AS (
    SELECT *,
           event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
               + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM event_history)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM marked
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events,
       count(DISTINCT product_id) AS products,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered
GROUP BY user_id, visit
