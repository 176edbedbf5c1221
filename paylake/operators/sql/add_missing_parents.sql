SELECT DISTINCT 'credit_cards' AS table_name, card_id AS key_value FROM transaction_updates
WHERE op = 'insert' AND card_id IS NOT NULL AND card_id NOT IN (SELECT id FROM credit_cards)
UNION
SELECT DISTINCT 'companies', business_id FROM transaction_updates
WHERE op = 'insert' AND business_id IS NOT NULL
  AND business_id NOT IN (SELECT company_id FROM companies)
