WITH @TX@, @USERS@,
ranked AS (
    SELECT user_num, day, amt, row_number() OVER (PARTITION BY user_num ORDER BY ts, id, amt, declined) AS rn
    FROM tx WHERE user_num IS NOT NULL AND ts IS NOT NULL
),
life AS (SELECT user_num, sum(amt) AS s, count(*) AS n FROM tx WHERE user_num IS NOT NULL GROUP BY user_num)
SELECT ranked.user_num AS user_id, users.origin, users.name || ' ' || users.surname AS full_name,
       users.email, ranked.day AS third_purchase_date,
       CAST(ranked.amt AS DECIMAL(18,2)) AS third_purchase_amount,
       CAST((sign(life.s) * ((2 * CAST(abs(life.s) * 100 AS HUGEINT) + life.n) // (2 * life.n)))::DECIMAL(36,0) * 0.01 AS DECIMAL(18,2)) AS lifetime_avg_amount
FROM ranked JOIN life ON ranked.user_num = life.user_num
JOIN users ON ranked.user_num = users.user_num
WHERE ranked.rn = 3
