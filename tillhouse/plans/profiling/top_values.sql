-- uses: lake_cells
SELECT table_name, column_name,
       row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value)::INT
           AS rank,
       value, count(*) AS frequency
FROM lake_cells
WHERE table_name <> 'categories' AND data_type = 'string' AND value IS NOT NULL
GROUP BY table_name, column_name, value
QUALIFY rank <= if(count(*) OVER (PARTITION BY table_name, column_name) <= 10, 5, 3)
