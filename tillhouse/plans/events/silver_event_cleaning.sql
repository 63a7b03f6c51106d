-- uses: event_history
WITH tidied AS (
    SELECT nullif(trim(user_id, ' '), '') AS user_id,
           translate(nullif(trim(event_type, ' '), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS event_type,
           translate(nullif(trim(product_id, ' '), ''),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS product_id,
           event_time,
           nullif(trim(ip_address, ' '), '') AS ip_address
    FROM event_history
)
SELECT *, event_time::DATE AS event_date, count(*) AS copies
FROM tidied
WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND year(event_time) = 2024
GROUP BY ALL
