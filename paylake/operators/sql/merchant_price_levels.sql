WITH @TX@, @CO@,
per_merchant AS (
    SELECT business_id, count(*) AS n, sum(amt) AS s FROM tx
    WHERE approved AND business_id IS NOT NULL GROUP BY business_id
)
SELECT co.merchant_price_position, co.merchant_category, CAST(count(*) AS BIGINT) AS merchants,
       CAST(sum(n) AS BIGINT) AS transactions, CAST(sum(s) AS DECIMAL(28,2)) AS approved_amount,
       CAST((sign(sum(s)) * ((2 * CAST(abs(sum(s)) * 100 AS HUGEINT) + sum(n)) // (2 * sum(n))))::DECIMAL(36,0) * 0.01 AS DECIMAL(18,2)) AS avg_ticket
FROM per_merchant JOIN co ON per_merchant.business_id = co.company_id
GROUP BY co.merchant_price_position, co.merchant_category
