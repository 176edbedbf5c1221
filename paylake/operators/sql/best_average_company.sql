WITH @TX@, @CO@,
by_name AS (
    SELECT co.company_name, sum(tx.amt) AS s, count(*) AS n
    FROM tx JOIN co ON tx.business_id = co.company_id
    GROUP BY co.company_name
),
keyed AS (SELECT *, (CAST(s * 100 AS HUGEINT) * CAST(1e18 AS HUGEINT)) // n AS k FROM by_name)
SELECT company_name, CAST((sign(s) * ((2 * CAST(abs(s) * 100 AS HUGEINT) + n) // (2 * n)))::DECIMAL(36,0) * 0.01 AS DECIMAL(18,2)) AS avg_amount
FROM keyed WHERE k = (SELECT max(k) FROM keyed)
