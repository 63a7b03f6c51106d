-- uses: event_history, decoded_events
WITH sent AS (
    SELECT user_id, event_type, product_id, event_time, ip_address,
           min(arrival) OVER (PARTITION BY msg_partition ORDER BY msg_offset DESC) AS due
    FROM decoded_events
), backfilled AS (
    SELECT * EXCLUDE (due) FROM sent
    WHERE due < TIMESTAMP '2024-03-01'
      AND coalesce(user_id, event_type, product_id, event_time::TEXT, ip_address) IS NOT NULL
    EXCEPT
    SELECT * FROM event_history
    EXCEPT
    SELECT * EXCLUDE (due) FROM sent
    WHERE due >= TIMESTAMP '2024-03-01' AND due < TIMESTAMP '2024-03-06'
)
SELECT *, event_time::DATE AS event_date
FROM (SELECT * FROM event_history
      UNION ALL
      SELECT * FROM backfilled
      UNION ALL
      SELECT * EXCLUDE (due) FROM sent WHERE due >= TIMESTAMP '2024-03-01')
