WITH folded AS (
    SELECT id, email,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS mailbox
    FROM users
)
SELECT *, min(id) OVER alike AS oldest_id, count(*) OVER alike AS accounts
FROM folded
WHERE mailbox <> ''
WINDOW alike AS (PARTITION BY mailbox)
QUALIFY accounts > 1
