WITH @TX@, @CO@
SELECT co.company_id, co.company_name, CAST(count(*) AS BIGINT) AS total_transactions,
       CASE WHEN count(*) < 400 THEN 'below_400' ELSE 'plus_400' END AS total_trans_category
FROM tx JOIN co ON tx.business_id = co.company_id
GROUP BY co.company_id, co.company_name
