-- uses: csv_fields
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY record_no)::INT AS position,
       list_resize(fields, if(table_name = 'products', 11, 2)) AS fields
FROM csv_fields
QUALIFY position <= if(table_name = 'products', 5, 10)
