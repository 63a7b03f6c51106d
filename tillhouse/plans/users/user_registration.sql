-- uses: unique_key_admission, surrogate_ids
SELECT request_seq,
       CASE admission WHEN 'no_key' THEN 'invalid' WHEN 'admitted' THEN 'created'
                      ELSE 'email_' || admission END AS status,
       id, screened.name, screened.email
FROM unique_key_admission screened LEFT JOIN surrogate_ids USING (request_seq)
