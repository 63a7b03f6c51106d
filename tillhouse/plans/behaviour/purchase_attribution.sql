-- uses: product_actions
SELECT p.user_id, p.product_id, p.event_time AS purchase_time, count(v.event_time) AS views,
       min(v.event_time) AS first_view_time, max(v.event_time) AS last_view_time
FROM product_actions p
LEFT JOIN product_actions v
    ON v.event_type = 'view' AND v.user_id = p.user_id AND v.product_id = p.product_id
    AND v.event_time BETWEEN p.event_time - INTERVAL 168 HOUR AND p.event_time
WHERE p.event_type = 'purchase'
GROUP BY p.user_id, p.product_id, p.event_time
