WITH @CO@
SELECT * FROM co
WHERE company_id NOT IN (SELECT business_id FROM transactions WHERE business_id IS NOT NULL)
