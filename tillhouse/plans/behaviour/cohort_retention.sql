-- uses: event_history
WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS week
    FROM event_history
    WHERE user_id IS NOT NULL AND year(event_time) = 2024
), cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM active
    GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, cohort_size,
       count(*) AS active_users, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (user_id)
GROUP BY cohort_week, week, cohort_size
