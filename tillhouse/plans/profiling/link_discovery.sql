-- uses: lake_columns, lake_cells
WITH expected(left_table, right_table, hint) AS (
    VALUES ('products', 'categories', 'cat'), ('user_events', 'products', 'product')
), pairs AS (
    SELECT left_table, l.column_name AS left_column, right_table, r.column_name AS right_column
    FROM expected
    JOIN lake_columns l ON l.table_name = left_table
    JOIN lake_columns r ON r.table_name = right_table AND r.data_type = l.data_type
    WHERE l.data_type IN ('string', 'bigint')
      AND (contains(l.column_name, hint)
           OR l.column_name IN (SELECT column_name FROM lake_columns
               WHERE table_name = right_table))
), known AS (
    SELECT DISTINCT table_name, column_name, value FROM lake_cells
)
SELECT pairs.*, count(l.value) AS left_distinct, count(r.value) AS matched_distinct,
       count(r.value) / nullif(count(l.value), 0) AS containment
FROM pairs
JOIN known l ON l.table_name = left_table AND l.column_name = left_column
LEFT JOIN known r ON r.table_name = right_table AND r.column_name = right_column
    AND r.value = l.value
GROUP BY ALL
