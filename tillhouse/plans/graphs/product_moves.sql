-- The number of moves from one product page to another.
-- uses: product_actions
WITH steps AS (
    SELECT lag(product_id) OVER in_order AS source, product_id AS target,
           event_time - lag(event_time) OVER in_order AS pause
    FROM product_actions
    WHERE event_type = 'view'
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, product_id)
)
SELECT source, target, count(*) AS moves, moves / sum(moves) OVER (PARTITION BY source) AS share
FROM steps
WHERE source <> target AND pause <= INTERVAL 30 MINUTE
GROUP BY source, target
