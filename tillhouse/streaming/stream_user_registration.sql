-- Streaming creates the same users, with the same ids, as one batch does.
-- uses: surrogate_ids
SELECT * FROM surrogate_ids
