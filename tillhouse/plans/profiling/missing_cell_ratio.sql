-- uses: lake_cells
SELECT table_name, count(stored) AS cells, count(*) FILTER (missing) AS missing_cells,
       round(100 * missing_cells / nullif(cells, 0), 1) AS missing_pct
FROM lake_cells
GROUP BY table_name
