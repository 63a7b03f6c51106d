-- uses: decoded_events
WITH screened AS (
    SELECT msg_partition, msg_offset,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
                WHEN body IS NULL THEN 'not_object'
                WHEN coalesce(user_id, '') = '' THEN 'no_user'
                WHEN coalesce(event_type, '') = '' THEN 'no_type'
                WHEN event_time IS NULL THEN 'bad_time'
                WHEN coalesce(product_id, '') = '' AND event_type <> 'search' THEN 'no_product'
           END AS reason
    FROM decoded_events
)
SELECT msg_partition, msg_offset, if(reason IS NULL, 'silver', 'quarantine') AS destination, reason
FROM screened
