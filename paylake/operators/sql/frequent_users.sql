WITH @USERS@,
counts AS (SELECT user_id, count(*) AS n FROM transactions WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT users.id AS user_id, users.name, users.surname, users.origin
FROM users JOIN counts ON users.id = counts.user_id
WHERE counts.n > 80
