WITH users_ids AS (SELECT id FROM european_users UNION ALL SELECT id FROM american_users),
fk AS (
    SELECT 'transactions.business_id' AS relation, 'transactions' AS table_name, 'business_id' AS column_name,
           business_id AS k, business_id IN (SELECT company_id FROM companies) AS found FROM transactions
    UNION ALL SELECT 'transactions.card_id', 'transactions', 'card_id', card_id,
           card_id IN (SELECT id FROM credit_cards) FROM transactions
    UNION ALL SELECT 'transactions.user_id', 'transactions', 'user_id', user_id,
           user_id IN (SELECT id FROM users_ids) FROM transactions
    UNION ALL SELECT 'credit_cards.user_id', 'credit_cards', 'user_id', user_id,
           user_id IN (SELECT id FROM users_ids) FROM credit_cards
    UNION ALL SELECT 'transactions.product_ids', 'transactions', 'product_ids', k,
           k IN (SELECT id FROM products)
    FROM (SELECT trim(unnest(string_split(product_ids, ','))) AS k FROM transactions) WHERE k <> ''
    UNION ALL SELECT 'card_changes.card_id', 'card_changes', 'card_id', card_id,
           card_id IN (SELECT id FROM credit_cards) FROM card_changes
)

SELECT DISTINCT relation, k AS key_value FROM fk WHERE found IS NOT TRUE
