-- The decoded messages of the event topic. Times are UTC without a zone, delays in seconds.
-- uses: event_objects
WITH fields AS (
    SELECT *, body ->> '$.timestamp' AS written, json_type(body, '$.timestamp') AS written_as
    FROM event_objects
), timed AS (
    SELECT *,
           CASE WHEN written_as IN ('BIGINT', 'UBIGINT')
                    THEN try(make_timestamp(written::BIGINT * 1000000))
                WHEN written_as = 'VARCHAR' AND regexp_matches(written, ':.*(Z|[+-]\d\d:?\d\d)$')
                    THEN try_cast(written AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                WHEN written_as = 'VARCHAR' THEN try_cast(written AS TIMESTAMP)
           END AS moment
    FROM fields
)
SELECT msg_partition, msg_offset, msg_timestamp AT TIME ZONE 'UTC' AS arrival, msg_value, body,
       body ->> '$.user_id' AS user_id, body ->> '$.event_type' AS event_type,
       body ->> '$.product_id' AS product_id,
       CASE WHEN year(moment) BETWEEN 1 AND 9999 THEN moment END AS event_time,
       body ->> '$.ip_address' AS ip_address,
       (epoch_us(arrival) - epoch_us(event_time)) / 1e6 AS delay
FROM timed
