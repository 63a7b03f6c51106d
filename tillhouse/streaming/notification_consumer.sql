SELECT msg_partition, msg_offset, try(decode(msg_value)) AS message
FROM topic_messages
WHERE topic = 'user-topic'
