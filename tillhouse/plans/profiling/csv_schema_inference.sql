-- uses: export_cells
SELECT table_name, column_name, position,
       CASE count(value)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(regexp_extract(value, '^[+-]?\d+$') AS BIGINT)) THEN 'integer'
           WHEN count(*) FILTER (value SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               THEN 'double'
           WHEN count(*) FILTER (lower(value) IN ('true', 'false')) THEN 'boolean'
           ELSE 'string'
       END AS inferred_type,
       count(value) AS value_count
FROM export_cells
GROUP BY table_name, column_name, position
