WITH @TX@, @CO@
SELECT DISTINCT country FROM co WHERE company_id IN (SELECT business_id FROM tx)
