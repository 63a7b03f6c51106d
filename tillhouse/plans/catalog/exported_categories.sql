-- The typed records of the category export.
-- uses: csv_fields
SELECT try_cast(regexp_extract(fields[1], '^[+-]?\d+$') AS BIGINT) AS id, fields[2] AS category_name
FROM csv_fields
WHERE table_name = 'categories'
