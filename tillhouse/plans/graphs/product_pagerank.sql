-- uses: product_moves
WITH RECURSIVE nodes AS (
    SELECT source AS product_id FROM product_moves UNION SELECT target FROM product_moves
), links AS (
    SELECT source, target, 0.85 * share AS share FROM product_moves
    UNION ALL
    SELECT product_id, product_id, 0 FROM nodes
), scores(iteration, product_id, score) AS (
    SELECT 0, product_id, 1 / count(*) OVER () FROM nodes
    UNION ALL
    SELECT iteration + 1, target, inflow + (1 - sum(inflow) OVER ()) / count(*) OVER ()
    FROM (SELECT iteration, target, sum(score * share) AS inflow
          FROM scores JOIN links ON source = product_id
          WHERE iteration < 20
          GROUP BY iteration, target)
)
SELECT product_id, score FROM scores WHERE iteration = 20
