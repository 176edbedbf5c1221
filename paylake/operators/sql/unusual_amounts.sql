WITH @TX@,
stats AS (
    SELECT business_id, count(*) AS n, sum(amt) AS s, avg(amt::DOUBLE) AS m, stddev_pop(amt::DOUBLE) AS sd
    FROM tx WHERE business_id IS NOT NULL GROUP BY business_id
)
SELECT tx.id, tx.business_id AS company_id, tx.amt AS amount, stats.m AS merchant_mean,
       stats.sd AS merchant_stddev
FROM tx JOIN stats ON tx.business_id = stats.business_id
WHERE tx.amt * stats.n > stats.s AND tx.amt::DOUBLE > stats.m + 3 * stats.sd
