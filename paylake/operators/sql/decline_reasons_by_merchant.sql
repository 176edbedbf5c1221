WITH @TX@
SELECT business_id AS company_id, decline_reason, CAST(count(*) AS BIGINT) AS declined_count
FROM tx WHERE is_declined GROUP BY business_id, decline_reason
