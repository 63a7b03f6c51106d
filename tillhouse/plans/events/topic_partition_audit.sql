WITH steps AS (
    SELECT *, msg_offset - lag(msg_offset) OVER in_order AS step,
           msg_timestamp < lag(msg_timestamp) OVER in_order AS backward
    FROM topic_messages
    WINDOW in_order AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
SELECT topic, msg_partition, count(*) AS messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (step > 1) AS gaps,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (backward) AS backward_steps
FROM steps
GROUP BY topic, msg_partition
