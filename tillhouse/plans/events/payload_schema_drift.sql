-- uses: event_objects
SELECT member.key AS field_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS messages,
       min(msg_timestamp) AT TIME ZONE 'UTC' AS first_seen,
       max(msg_timestamp) AT TIME ZONE 'UTC' AS last_seen,
       member.key IN ('user_id', 'event_type', 'product_id', 'timestamp', 'ip_address') AS declared
FROM event_objects, LATERAL json_each(body) AS member
GROUP BY ALL
