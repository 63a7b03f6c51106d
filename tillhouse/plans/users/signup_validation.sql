WITH bodies AS (
    SELECT request_seq, CASE WHEN json_valid(request_body) THEN request_body END AS body
    FROM signup_requests
), members AS (
    SELECT request_seq, unnest(['name', 'email']) AS field,
           unnest([json_type(body, '$.name'), json_type(body, '$.email')]) AS kind
    FROM bodies
    WHERE json_type(body) = 'OBJECT'
)
SELECT request_seq, 'body' AS field, if(body IS NULL, 'not_json', 'not_object') AS error
FROM bodies
WHERE json_type(body) IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT request_seq, field,
       CASE WHEN kind IS NULL THEN 'missing' WHEN kind = 'NULL' THEN 'null_value'
           ELSE 'not_string' END
FROM members
WHERE kind IS DISTINCT FROM 'VARCHAR'
