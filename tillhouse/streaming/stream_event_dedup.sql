-- uses: decoded_events
SELECT DISTINCT user_id, event_type, product_id, event_time, ip_address
FROM decoded_events
WHERE abs(delay) <= 86400
