WITH sent AS (
    SELECT text[19:] AS email, count(*) AS notices
    FROM (SELECT try(decode(msg_value)) AS text FROM topic_messages WHERE topic = 'user-topic')
    WHERE starts_with(text, 'New user created: ')
    GROUP BY ALL
), owners AS (
    SELECT email, min(id) AS user_id FROM users WHERE email IS NOT NULL GROUP BY email
)
SELECT email,
       CASE WHEN notices IS NULL THEN 'lost' WHEN user_id IS NULL THEN 'stray' ELSE 'repeated' END
           AS status,
       user_id, coalesce(notices, 0) AS notices
FROM owners FULL JOIN sent USING (email)
WHERE user_id IS NULL OR notices IS DISTINCT FROM 1
