-- uses: event_history, decoded_events
SELECT * FROM event_history
UNION ALL
(SELECT user_id, event_type, product_id, event_time, ip_address
 FROM decoded_events
 WHERE coalesce(user_id, event_type, product_id, event_time::TEXT, ip_address) IS NOT NULL
 EXCEPT
 SELECT * FROM event_history)
