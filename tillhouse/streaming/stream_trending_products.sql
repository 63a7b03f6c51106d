-- uses: event_history
WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start,
           product_id
    FROM event_history
    WHERE event_type = 'view' AND product_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id)::INT
           AS rank,
       product_id, count(*) AS views
FROM windowed
GROUP BY window_start, product_id
QUALIFY rank <= 10
