WITH @TX@, @CO@
SELECT tx.id AS transaction_id
FROM tx JOIN co ON tx.business_id = co.company_id
WHERE tx.approved AND co.country = 'Germany'
