WITH positions AS (
    SELECT group_id, topic, msg_partition, next_offset
    FROM consumer_offsets
    QUALIFY commit_seq = max(commit_seq) OVER (PARTITION BY group_id, topic, msg_partition)
), readers AS (
    SELECT group_id, topic, msg_partition FROM positions
    UNION
    SELECT group_id, topic, known.msg_partition
    FROM positions
    JOIN (SELECT DISTINCT topic, msg_partition FROM topic_messages) known USING (topic)
), judged AS (
    SELECT *, msg_offset >= coalesce(next_offset, msg_offset) AS unread
    FROM readers
    LEFT JOIN positions USING (group_id, topic, msg_partition)
    LEFT JOIN topic_messages USING (topic, msg_partition)
)
SELECT group_id, topic, msg_partition, next_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (unread) AS unread_messages,
       coalesce(sum(octet_length(msg_value)) FILTER (unread), 0)::BIGINT AS unread_bytes,
       min(msg_timestamp) FILTER (unread) AT TIME ZONE 'UTC' AS oldest_unread
FROM judged
GROUP BY group_id, topic, msg_partition, next_offset
