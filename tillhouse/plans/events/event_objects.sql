-- The messages of the event topic, with a body that is null unless the payload is a JSON object.
SELECT * EXCLUDE (text),
       CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS body
FROM (SELECT *, try(decode(msg_value)) AS text FROM topic_messages WHERE topic = 'user_events')
