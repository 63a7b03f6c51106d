-- uses: surrogate_ids
SELECT 'user-topic' AS topic, false AS has_key, 'New user created: ' || email AS message,
       strlen(message)::INT AS value_bytes
FROM surrogate_ids
