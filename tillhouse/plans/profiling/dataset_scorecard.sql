-- uses: lake_cells
SELECT sum(bytes) / 1048576 AS size_mib,
       count(stored) FILTER (column_name = 'asin') AS product_rows,
       count(DISTINCT data_type)::INT AS type_count,
       count(*) FILTER (missing AND table_name = 'products') AS missing_cells,
       round(100 * missing_cells / nullif(count(stored) FILTER (table_name = 'products'), 0), 1)
           AS missing_pct
FROM lake_cells
WHERE table_name <> 'user_events'
