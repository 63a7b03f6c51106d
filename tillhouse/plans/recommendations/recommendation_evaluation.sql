-- uses: product_actions
WITH training AS (
    SELECT DISTINCT user_id, product_id
    FROM product_actions
    WHERE event_type = 'purchase' AND event_time < TIMESTAMP '2024-02-19'
), relevant AS (
    SELECT user_id, product_id
    FROM product_actions
    WHERE event_type = 'purchase' AND event_time < TIMESTAMP '2024-02-26'
    EXCEPT
    SELECT * FROM training
), audience AS (
    SELECT user_id, count(*) AS wanted FROM relevant GROUP BY user_id
), lists AS (
    SELECT user_id, product_id,
           row_number() OVER (PARTITION BY user_id ORDER BY buyers DESC, product_id) AS place
    FROM (SELECT * FROM audience, (SELECT product_id, count(*) AS buyers FROM training
        GROUP BY ALL))
    ANTI JOIN training USING (user_id, product_id)
), lengths(k) AS (
    VALUES (1), (5), (10)
), scored AS (
    SELECT k, wanted, count(place) AS hits, coalesce(sum(1 / log2(place + 1)), 0) AS gain,
           list_sum(list_transform(range(least(k, wanted)), lambda i: 1 / log2(i + 2))) AS best_gain
    FROM (SELECT * FROM audience, lengths) a
    LEFT JOIN (SELECT * FROM lists JOIN relevant USING (user_id, product_id)) h
        ON h.user_id = a.user_id AND place <= k
    GROUP BY k, a.user_id, wanted
)
SELECT k, count(wanted) AS users, avg(hits / k) AS precision, avg(hits / wanted) AS recall,
       avg(sign(hits)) AS hit_rate, avg(gain / best_gain) AS ndcg
FROM lengths LEFT JOIN scored USING (k)
GROUP BY k
