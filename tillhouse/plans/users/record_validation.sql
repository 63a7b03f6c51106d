WITH bodies AS (
    SELECT request_seq, CASE WHEN json_valid(request_body) THEN request_body END AS body,
           (json_type(body, '$.name') = 'VARCHAR' AND json_type(body, '$.email') = 'VARCHAR')
               IS TRUE
               AS valid
    FROM signup_requests
)
SELECT request_seq, CASE WHEN valid THEN body ->> '$.name' END AS name,
       CASE WHEN valid THEN body ->> '$.email' END AS email, valid
FROM bodies
