SELECT topic, msg_partition, msg_offset, msg_timestamp AT TIME ZONE 'UTC' AS msg_timestamp,
       (msg_timestamp AT TIME ZONE 'UTC')::DATE AS ingest_date,
       octet_length(msg_key)::INT AS key_bytes, octet_length(msg_value)::INT AS value_bytes,
       sha256(msg_value) AS value_sha256
FROM topic_messages
