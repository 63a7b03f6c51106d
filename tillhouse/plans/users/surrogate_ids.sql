-- uses: unique_key_admission
SELECT request_seq,
       (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY request_seq) AS id,
       name, email
FROM unique_key_admission
WHERE admission = 'admitted'
