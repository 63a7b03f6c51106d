-- uses: event_history
SELECT ip_address, date_trunc('minute', event_time) AS minute_start, count(*) AS events,
       count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products
FROM event_history
WHERE ip_address IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
HAVING events >= 30
