-- uses: decoded_events
SELECT user_id, event_type, product_id, event_time AS timestamp, ip_address FROM decoded_events
