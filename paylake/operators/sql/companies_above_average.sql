WITH @TX@, @CO@
SELECT DISTINCT co.company_name
FROM tx JOIN co ON tx.business_id = co.company_id
WHERE tx.approved AND tx.amt * (SELECT count(*) FROM tx) > (SELECT sum(amt) FROM tx)
