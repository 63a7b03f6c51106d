-- uses: decoded_events
SELECT user_id, event_type, product_id, event_time AS timestamp, ip_address
FROM decoded_events
QUALIFY min(arrival) OVER (PARTITION BY msg_partition ORDER BY msg_offset DESC)
        >= TIMESTAMP '2024-03-01'
