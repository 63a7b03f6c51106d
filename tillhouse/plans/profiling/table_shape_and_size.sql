-- uses: lake_cells
SELECT table_name, column_name, position, data_type, count(stored) AS row_count, column_count,
       sum(bytes)::BIGINT AS column_bytes,
       sum(sum(bytes)) OVER (PARTITION BY table_name) / 1048576 AS table_mib
FROM lake_cells
GROUP BY table_name, column_name, position, data_type, column_count
