-- uses: decoded_events
SELECT msg_partition, msg_offset, user_id, event_type, product_id, event_time AS timestamp,
       ip_address
FROM decoded_events
