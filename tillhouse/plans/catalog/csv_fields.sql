-- The fields of every record of both exports, unquoted, with null for an empty field.
SELECT table_name, record_no,
       list_transform(
           regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda field: nullif(
               CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
       ) AS fields
FROM (SELECT 'products' AS table_name, * FROM product_csv
      UNION ALL
      SELECT 'categories', * FROM category_csv)
WHERE regexp_matches(record_text, '\S')
