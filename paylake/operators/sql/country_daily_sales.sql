WITH @TX@, @CO@
SELECT co.country, tx.day AS sales_date, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(tx.amt) AS DECIMAL(28,2)) AS total_sales
FROM tx JOIN co ON tx.business_id = co.company_id
WHERE tx.day IS NOT NULL GROUP BY co.country, tx.day
