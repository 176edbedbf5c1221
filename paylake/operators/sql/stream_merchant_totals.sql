WITH @TX@
SELECT business_id AS company_id, CAST(count(*) AS BIGINT) AS transactions,
       CAST(COALESCE(sum(amt) FILTER (WHERE approved), 0) AS DECIMAL(28,2)) AS approved_amount
FROM tx WHERE business_id IS NOT NULL GROUP BY business_id
