-- uses: event_history, product_facts
SELECT ['category_week', 'category', 'week', 'total'][grouping(category_id, week_start) + 1]
           AS level,
       category_id, week_start, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       coalesce(sum(price), 0) AS revenue
FROM (SELECT DISTINCT *, date_trunc('week', event_time)::DATE AS week_start FROM event_history)
LEFT JOIN product_facts USING (product_id)
WHERE event_type = 'purchase' AND event_time IS NOT NULL
GROUP BY CUBE (category_id, week_start)
HAVING purchases > 0
