WITH @TX@, @USERS@
SELECT CAST(date_trunc('month', tx.day) AS DATE) AS month, users.origin,
       CAST(count(*) AS BIGINT) AS transactions, CAST(sum(tx.amt) AS DECIMAL(28,2)) AS total_amount
FROM tx JOIN users ON tx.user_num = users.user_num
WHERE tx.approved AND tx.ts IS NOT NULL
GROUP BY 1, 2
