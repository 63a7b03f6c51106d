-- uses: export_cells
WITH typed AS (
    SELECT * EXCLUDE (value),
           CASE WHEN value IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL
                WHEN data_type = 'string' THEN value
                WHEN data_type = 'double' THEN (try_cast(value AS DOUBLE) + 0)::TEXT
                WHEN data_type = 'bigint'
                    THEN try_cast(regexp_extract(value, '^[+-]?\d+$') AS BIGINT)::TEXT
                WHEN lower(value) IN ('true', 'false') THEN lower(value)
           END AS parsed,
           CASE WHEN data_type IN ('double', 'bigint') AND isfinite(try_cast(parsed AS DOUBLE))
                THEN try_cast(parsed AS DOUBLE) END AS x
    FROM export_cells
), repeats AS (
    SELECT table_name, count(*) - count(DISTINCT content) AS duplicate_rows
    FROM (SELECT table_name, list(parsed ORDER BY position) AS content
          FROM typed
          GROUP BY table_name, record_no)
    GROUP BY table_name
)
SELECT table_name, column_name, data_type, count(record_no) AS row_count,
       count(record_no) - count(parsed) AS missing_count, duplicate_rows,
       CASE WHEN data_type = 'string' THEN count(DISTINCT parsed) END AS distinct_count,
       avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM typed JOIN repeats USING (table_name)
GROUP BY table_name, column_name, data_type, duplicate_rows
