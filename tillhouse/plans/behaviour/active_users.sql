-- uses: event_history
WITH active AS (
    SELECT DISTINCT user_id, event_time::DATE AS day,
           min(event_time::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM event_history
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT event_date,
       count(*) FILTER (day = event_date) AS daily_users,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users,
       count(*) FILTER (first_day = event_date) AS new_users
FROM (SELECT DISTINCT day AS event_date FROM active)
JOIN active ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
