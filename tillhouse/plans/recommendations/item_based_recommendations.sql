WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT user_id, product_id
          FROM user_events
          WHERE event_type = 'purchase' AND user_id <> '' AND product_id <> '')
), neighbours AS (
    SELECT a.product_id AS own_id, b.product_id, count(*) / sqrt(a.buyers * b.buyers) AS similarity
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
    QUALIFY row_number() OVER (PARTITION BY a.product_id
                               ORDER BY round(similarity, 9) DESC, b.product_id) <= 20
), scores AS (
    SELECT user_id, n.product_id, sum(similarity) AS score
    FROM bought JOIN neighbours n ON own_id = bought.product_id
    GROUP BY ALL
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, product_id)::INT
           AS rank,
       product_id, score
FROM scores ANTI JOIN bought USING (user_id, product_id)
QUALIFY rank <= 10
