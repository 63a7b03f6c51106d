-- The columns of the profiled tables.
WITH listed(table_name, names, types) AS (VALUES
    ('products',
     ['asin', 'title', 'imgurl', 'producturl', 'stars', 'reviews', 'price', 'listprice',
      'category_id', 'isbestseller', 'boughtinlastmonth'],
     ['string', 'string', 'string', 'string', 'double', 'bigint', 'double', 'double',
      'bigint', 'boolean', 'bigint']),
    ('categories', ['id', 'category_name'], ['bigint', 'string']),
    ('user_events',
     ['user_id', 'event_type', 'product_id', 'event_time', 'ip_address'],
     ['string', 'string', 'string', 'timestamp', 'string'])
)
SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position,
       unnest(types) AS data_type, len(names)::INT AS column_count
FROM listed
