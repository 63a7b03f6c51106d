-- uses: lake_cells
WITH numbers AS (
    SELECT column_name, try_cast(value AS DOUBLE) AS number,
           CASE WHEN isfinite(number) THEN number END AS x
    FROM lake_cells
    WHERE table_name = 'products' AND data_type IN ('double', 'bigint')
)
SELECT column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM numbers
GROUP BY column_name
