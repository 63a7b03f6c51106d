-- uses: record_validation
SELECT request_seq, name, email,
       CASE WHEN NOT valid THEN 'no_key'
            WHEN email IN (SELECT email FROM users) THEN 'stored'
            WHEN request_seq > min(request_seq) OVER (PARTITION BY email) THEN 'repeated'
            ELSE 'admitted' END AS admission
FROM record_validation
