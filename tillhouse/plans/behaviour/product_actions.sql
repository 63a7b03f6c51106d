-- The distinct things that a known user did to a known product at a known time.
-- uses: event_history
SELECT DISTINCT user_id, product_id, event_time, event_type
FROM event_history
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
