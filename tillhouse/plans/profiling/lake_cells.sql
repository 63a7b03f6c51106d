-- Every cell of the profiled tables as text. An empty table gives one row per column, not stored.
-- uses: lake_columns
WITH texts AS (
    SELECT 'products' AS table_name,
           [asin, title, imgurl, producturl, stars::TEXT, reviews::TEXT, price::TEXT,
            listprice::TEXT, category_id::TEXT, isbestseller::TEXT,
            boughtinlastmonth::TEXT] AS fields
    FROM products
    UNION ALL
    SELECT 'categories', [id::TEXT, category_name] FROM categories
    UNION ALL
    SELECT 'user_events', [user_id, event_type, product_id, epoch_us(event_time)::TEXT, ip_address]
    FROM user_events
), cells AS (
    SELECT table_name, generate_subscripts(fields, 1) AS position, unnest(fields) AS value,
           true AS stored
    FROM texts
)
SELECT c.*, value, stored,
       stored AND (value IS NULL OR (data_type = 'double' AND value LIKE '%nan')) AS missing,
       CASE WHEN value IS NULL THEN 0
            WHEN data_type = 'string' THEN strlen(value)
            WHEN data_type = 'boolean' THEN 1
            ELSE 8 END AS bytes
FROM lake_columns c LEFT JOIN cells USING (table_name, position)
