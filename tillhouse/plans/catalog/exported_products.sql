-- The typed records of the product export, with the problem of each damaged one.
-- uses: csv_fields
WITH typed AS (
    SELECT record_no, fields,
           fields[1] AS asin, fields[2] AS title, fields[3] AS imgurl, fields[4] AS producturl,
           try_cast(fields[5] AS DOUBLE) AS stars,
           try_cast(regexp_extract(fields[6], '^[+-]?\d+$') AS BIGINT) AS reviews,
           try_cast(fields[7] AS DOUBLE) AS price,
           try_cast(fields[8] AS DOUBLE) AS listprice,
           try_cast(regexp_extract(fields[9], '^[+-]?\d+$') AS BIGINT) AS category_id,
           CASE lower(fields[10]) WHEN 'true' THEN true WHEN 'false' THEN false END AS isbestseller,
           try_cast(regexp_extract(fields[11], '^[+-]?\d+$') AS BIGINT) AS boughtinlastmonth
    FROM csv_fields
    WHERE table_name = 'products'
)
SELECT * EXCLUDE (fields),
       CASE WHEN len(fields) <> 11 THEN 'field_count'
            WHEN list_count(fields[5:11]) > list_count(
                [stars, reviews, price, listprice, category_id, isbestseller::INT,
                    boughtinlastmonth]
            ) THEN 'bad_value'
       END AS problem
FROM typed
