WITH @TX@, @CO@
SELECT co.company_id, co.company_name, co.phone, co.country,
       CAST((sign(sum(tx.amt)) * ((2 * CAST(abs(sum(tx.amt)) * 100 AS HUGEINT) + count(*)) // (2 * count(*))))::DECIMAL(36,0) * 0.01 AS DECIMAL(18,2)) AS avg_amount
FROM tx JOIN co ON tx.business_id = co.company_id
WHERE tx.approved
GROUP BY co.company_id, co.company_name, co.phone, co.country
