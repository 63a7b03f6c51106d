-- uses: decoded_events
SELECT date_trunc('hour', event_time) AS window_start, event_type, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM decoded_events
WHERE abs(delay) <= 3600 AND event_type IS NOT NULL
GROUP BY ALL
