WITH @TX@, @CO@,
cards AS (SELECT DISTINCT ON (id) id, iban FROM credit_cards)
SELECT cards.iban, CAST((sign(sum(tx.amt)) * ((2 * CAST(abs(sum(tx.amt)) * 100 AS HUGEINT) + count(*)) // (2 * count(*))))::DECIMAL(36,0) * 0.01 AS DECIMAL(18,2)) AS avg_amount
FROM tx JOIN co ON tx.business_id = co.company_id
JOIN cards ON tx.card_id = cards.id
WHERE co.company_name = 'Vandrelo Trading Ltd'
GROUP BY cards.iban
