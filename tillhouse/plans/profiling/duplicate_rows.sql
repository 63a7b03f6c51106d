WITH copies AS (
    SELECT 'products' AS table_name, count(*) AS n
    FROM products
    GROUP BY asin, title, imgurl, producturl, nullif(stars, 'NaN'), reviews, nullif(price, 'NaN'),
             nullif(listprice, 'NaN'), category_id, isbestseller, boughtinlastmonth
    UNION ALL
    SELECT 'categories', count(*) FROM categories GROUP BY id, category_name
    UNION ALL
    SELECT 'user_events', count(*)
    FROM user_events
    GROUP BY user_id, event_type, product_id, event_time, ip_address
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n - 1), 0)::BIGINT AS duplicate_rows
FROM (VALUES ('products'), ('categories'), ('user_events')) listed(table_name)
LEFT JOIN copies USING (table_name)
GROUP BY table_name
