-- Every field of both exports under its header name. An empty export gives one row per column.
-- uses: lake_columns, csv_fields
SELECT table_name,
       if(table_name = 'products',
          ['asin', 'title', 'imgUrl', 'productURL', 'stars', 'reviews', 'price', 'listPrice',
           'category_id', 'isBestSeller', 'boughtInLastMonth'][position],
          column_name) AS column_name,
       position, data_type, record_no, fields[position] AS value
FROM lake_columns LEFT JOIN csv_fields USING (table_name)
WHERE table_name <> 'user_events'
