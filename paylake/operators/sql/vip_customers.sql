WITH @TX@, @USERS@,
spend AS (
    SELECT user_num, count(*) AS n, sum(amt) AS s, max(amt) AS mx
    FROM tx WHERE approved AND user_num IS NOT NULL GROUP BY user_num HAVING sum(amt) > 500
)
SELECT spend.user_num AS user_id, users.origin, users.name || ' ' || users.surname AS full_name,
       users.email, CAST(spend.n AS BIGINT) AS num_purchases, CAST((sign(spend.s) * ((2 * CAST(abs(spend.s) * 100 AS HUGEINT) + spend.n) // (2 * spend.n)))::DECIMAL(36,0) * 0.01 AS DECIMAL(18,2)) AS avg_ticket,
       CAST(spend.mx AS DECIMAL(18,2)) AS max_purchase, CAST(spend.s AS DECIMAL(18,2)) AS total_spent
FROM spend JOIN users ON spend.user_num = users.user_num
