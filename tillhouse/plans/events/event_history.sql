-- The event history with its times in UTC without a zone, so that days are UTC days.
SELECT * REPLACE (event_time AT TIME ZONE 'UTC' AS event_time) FROM user_events
