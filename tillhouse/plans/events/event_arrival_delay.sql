-- uses: decoded_events
SELECT arrival::DATE AS arrival_date, count(*) AS messages, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 3600) AS over_hour, count(*) FILTER (delay > 86400) AS over_day,
       quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.99) AS p99_delay
FROM decoded_events
WHERE event_time IS NOT NULL
GROUP BY ALL
