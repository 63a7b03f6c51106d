-- uses: lake_cells
SELECT table_name, column_name, count(DISTINCT value) AS distinct_count
FROM lake_cells
WHERE table_name <> 'categories' AND data_type = 'string'
GROUP BY table_name, column_name
