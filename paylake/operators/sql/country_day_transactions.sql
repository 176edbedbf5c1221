WITH @TX@, @CO@
SELECT tx.id AS transaction_id, tx.card_id, tx.business_id AS company_id, tx.ts AS timestamp,
       tx.amt AS amount, tx.declined_flag AS declined
FROM tx JOIN co ON tx.business_id = co.company_id
WHERE co.country = 'Germany' AND tx.day = DATE '2022-03-12'
