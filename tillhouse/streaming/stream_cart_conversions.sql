-- uses: decoded_events
WITH timely AS (
    SELECT DISTINCT user_id, product_id, event_type, event_time
    FROM decoded_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND abs(delay) <= 3600
)
SELECT a.user_id, a.product_id, a.event_time AS cart_time, p.event_time AS purchase_time
FROM timely a
LEFT JOIN timely p
    ON p.event_type = 'purchase' AND p.user_id = a.user_id AND p.product_id = a.product_id
    AND p.event_time BETWEEN a.event_time AND a.event_time + INTERVAL 1 HOUR
WHERE a.event_type = 'add_to_cart'
