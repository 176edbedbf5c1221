WITH @TX@, @CO@
SELECT CAST(count(DISTINCT country) AS BIGINT) AS total_countries
FROM co WHERE company_id IN (SELECT business_id FROM tx)
