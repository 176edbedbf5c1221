WITH pk AS (
    SELECT 'transactions' AS table_name, 'id' AS column_name, id AS k FROM transactions
    UNION ALL SELECT 'companies', 'company_id', company_id FROM companies
    UNION ALL SELECT 'credit_cards', 'id', id FROM credit_cards
    UNION ALL SELECT 'users', 'id', id FROM european_users
    UNION ALL SELECT 'users', 'id', id FROM american_users
    UNION ALL SELECT 'products', 'id', id FROM products
)

SELECT table_name, k AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM pk WHERE k IS NOT NULL GROUP BY table_name, k HAVING count(*) > 1
