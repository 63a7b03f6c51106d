-- uses: product_facts
WITH actions AS (
    SELECT DISTINCT user_id, product_id, category_id, event_type
    FROM user_events JOIN product_facts USING (product_id)
    WHERE user_id IS NOT NULL AND category_id IS NOT NULL
), popular AS (
    SELECT product_id, category_id, count(*) AS buyers
    FROM actions
    WHERE event_type = 'purchase'
    GROUP BY ALL
), favourites AS (
    SELECT user_id, category_id AS favourite
    FROM actions
    WHERE event_type = 'view'
    GROUP BY user_id, category_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) = 1
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY buyers DESC, p.product_id)::INT AS rank,
       p.product_id, buyers, if(favourite IS NULL, 'overall', 'category') AS source
FROM users
LEFT JOIN favourites f ON f.user_id = id::TEXT
JOIN (SELECT * FROM popular UNION ALL SELECT * REPLACE (NULL AS category_id) FROM popular) p
    ON p.category_id IS NOT DISTINCT FROM favourite
ANTI JOIN actions own
    ON own.event_type = 'purchase' AND own.user_id = id::TEXT AND own.product_id = p.product_id
QUALIFY rank <= 5
