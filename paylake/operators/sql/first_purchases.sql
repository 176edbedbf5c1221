WITH @TX@, @USERS@,
ranked AS (
    SELECT user_num, day, amt, row_number() OVER (PARTITION BY user_num ORDER BY ts, id, amt, declined) AS rn
    FROM tx WHERE user_num IS NOT NULL AND ts IS NOT NULL
),
firsts AS (
    SELECT user_num, max(day) FILTER (WHERE rn = 3) AS d3, max(amt) FILTER (WHERE rn = 3) AS a3,
           sum(amt) AS s, count(*) AS n
    FROM ranked WHERE rn <= 3 GROUP BY user_num
)
SELECT firsts.user_num AS user_id, users.origin, users.name || ' ' || users.surname AS full_name,
       users.email, firsts.d3 AS third_purchase_date,
       CAST(firsts.a3 AS DECIMAL(18,2)) AS third_purchase_amount,
       CAST((sign(firsts.s) * ((2 * CAST(abs(firsts.s) * 100 AS HUGEINT) + firsts.n) // (2 * firsts.n)))::DECIMAL(36,0) * 0.01 AS DECIMAL(18,2)) AS avg_first_three_trans
FROM firsts JOIN users ON firsts.user_num = users.user_num
