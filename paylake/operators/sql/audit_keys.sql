WITH pk AS (
    SELECT 'transactions' AS table_name, 'id' AS column_name, id AS k FROM transactions
    UNION ALL SELECT 'companies', 'company_id', company_id FROM companies
    UNION ALL SELECT 'credit_cards', 'id', id FROM credit_cards
    UNION ALL SELECT 'users', 'id', id FROM european_users
    UNION ALL SELECT 'users', 'id', id FROM american_users
    UNION ALL SELECT 'products', 'id', id FROM products
)
,
users_ids AS (SELECT id FROM european_users UNION ALL SELECT id FROM american_users),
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

SELECT table_name, column_name, 'duplicate' AS kind, k AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM pk WHERE k IS NOT NULL GROUP BY table_name, column_name, k HAVING count(*) > 1
UNION ALL
SELECT table_name, column_name, 'null', NULL, CAST(count(*) AS BIGINT)
FROM pk WHERE k IS NULL GROUP BY table_name, column_name
UNION ALL
SELECT table_name, column_name, 'orphan', k, CAST(count(*) AS BIGINT)
FROM fk WHERE found IS NOT TRUE AND relation <> 'card_changes.card_id'
GROUP BY table_name, column_name, k
