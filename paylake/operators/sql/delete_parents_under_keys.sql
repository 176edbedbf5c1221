WITH on_file AS (
    SELECT 'companies' AS table_name, company_id AS key_value FROM companies
    UNION SELECT 'credit_cards', id FROM credit_cards
    UNION SELECT 'products', id FROM products
    UNION SELECT 'users', id FROM european_users
    UNION SELECT 'users', id FROM american_users
),
uses AS (
    SELECT 'companies' AS table_name, business_id AS key_value FROM transactions
    UNION ALL SELECT 'credit_cards', card_id FROM transactions
    UNION ALL SELECT 'users', user_id FROM transactions
    UNION ALL SELECT 'products', unnest(list_distinct(list_transform(string_split(product_ids, ','), lambda x: trim(x))))
    FROM transactions
    UNION ALL
    SELECT DISTINCT ON (c.id, c.user_id) 'users', c.user_id FROM credit_cards c
    WHERE c.id IN (SELECT card_id FROM transactions WHERE card_id IS NOT NULL)
)
SELECT f.table_name, f.key_value, count(u.key_value) AS used_by,
       CASE WHEN count(u.key_value) > 0 THEN 'refused' ELSE 'deleted' END AS outcome
FROM on_file f LEFT JOIN uses u ON f.table_name = u.table_name AND f.key_value = u.key_value
WHERE f.key_value IS NOT NULL
GROUP BY ALL
