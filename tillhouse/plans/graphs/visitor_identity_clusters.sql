WITH RECURSIVE shared AS (
    SELECT *
    FROM (SELECT DISTINCT user_id, ip_address FROM user_events)
    WHERE user_id <> '' AND ip_address NOT IN ('', 'unknown')
    QUALIFY count(*) OVER (PARTITION BY ip_address) <= 10
), links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM shared a JOIN shared b USING (ip_address)
), reach(user_id, reached) AS (
    SELECT user_id, user_id FROM user_events WHERE user_id <> ''
    UNION
    SELECT other, reached FROM reach JOIN links ON one = user_id WHERE reached < other
)
SELECT user_id, min(reached) AS cluster_id,
       count(*) OVER (PARTITION BY min(reached)) AS cluster_size
FROM reach
GROUP BY user_id
