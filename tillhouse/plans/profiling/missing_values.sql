-- uses: lake_cells
SELECT table_name, column_name, count(*) FILTER (missing) AS missing_count,
       round(100 * missing_count / count(*), 1) AS missing_pct
FROM lake_cells
GROUP BY table_name, column_name
HAVING missing_count > 0
