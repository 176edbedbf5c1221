WITH @TX@
SELECT id AS transaction_id, card_id, business_id AS company_id, ts AS timestamp, amt AS amount,
       declined_flag AS declined
FROM tx
WHERE ts BETWEEN TIMESTAMP '2022-12-01 12:00:00' AND TIMESTAMP '2022-12-31 12:00:00'
