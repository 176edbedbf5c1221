-- snippet: DEC
'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'
-- snippet: TIME
'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'
-- snippet: TX
tx AS (
    SELECT t.*,
        COALESCE(CASE WHEN regexp_full_match(trim(t.amount), @DEC@)
                      THEN round(TRY_CAST(trim(t.amount) AS DECIMAL(38,10)), 2)::DECIMAL(18,2) END,
                 0::DECIMAL(18,2)) AS amt,
        COALESCE(trim(t.declined) = '0', false) AS approved,
        COALESCE(trim(t.declined) = '1', false) AS is_declined,
        CASE WHEN trim(t.declined) = '0' THEN 0 WHEN trim(t.declined) = '1' THEN 1 END AS declined_flag,
        CASE WHEN regexp_full_match(t.timestamp, @TIME@)
             THEN try_strptime(t.timestamp, '%Y-%m-%d %H:%M:%S') END AS ts,
        CAST(CASE WHEN regexp_full_match(t.timestamp, @TIME@)
             THEN try_strptime(t.timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE) AS day,
        CASE WHEN regexp_full_match(trim(t.user_id), '[0-9]+')
             THEN TRY_CAST(trim(t.user_id) AS BIGINT) END AS user_num
    FROM transactions t
)
-- snippet: CO
co AS (SELECT DISTINCT * FROM companies)
-- snippet: USERS
users AS (
    SELECT *, CASE WHEN regexp_full_match(trim(id), '[0-9]+') THEN TRY_CAST(trim(id) AS BIGINT) END AS user_num
    FROM (SELECT DISTINCT *, 'european' AS origin FROM european_users
          UNION ALL
          SELECT DISTINCT *, 'american' AS origin FROM american_users)
)
-- snippet: PRODUCTS
prod AS (
    SELECT DISTINCT ON (product_id) *
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+')
                         THEN TRY_CAST(trim(id) AS BIGINT) END AS product_id,
                 CASE WHEN regexp_full_match(trim(price), @DEC@)
                      THEN round(TRY_CAST(trim(price) AS DECIMAL(38,10)), 2)::DECIMAL(18,2) END AS price_num
          FROM products)
    WHERE product_id IS NOT NULL
)
-- snippet: ITEMS
items AS (
    SELECT t.*, TRY_CAST(trim(piece) AS BIGINT) AS product_id
    FROM (SELECT tx.*, unnest(string_split(tx.product_ids, ',')) AS piece FROM tx) t
    WHERE regexp_full_match(trim(piece), '[+-]?[0-9]+')
)

-- snippet: GATE
WITH @TX@,
tx_clean AS (
    SELECT id AS transaction_id, business_id AS company_id, card_id, user_num AS user_id,
           CASE WHEN product_ids IS NOT NULL THEN
                list_transform(string_split(product_ids, ','),
                               lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN TRY_CAST(trim(x) AS BIGINT) END)
           END AS product_ids
    FROM tx
),
users_clean AS (
    SELECT CAST(CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS BIGINT) END AS VARCHAR) AS k
    FROM (SELECT id FROM european_users UNION ALL SELECT id FROM american_users)
),
products_clean AS (
    SELECT CAST(CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS BIGINT) END AS VARCHAR) AS k
    FROM products
),
pk AS (
    SELECT 'pk:transactions_clean' AS relation, transaction_id AS k FROM tx_clean
    UNION ALL SELECT 'pk:companies_clean', company_id FROM companies
    UNION ALL SELECT 'pk:credit_cards_clean', id FROM credit_cards
    UNION ALL SELECT 'pk:users_combined', k FROM users_clean
    UNION ALL SELECT 'pk:products_clean', k FROM products_clean
),
fk AS (
    SELECT 'fk:transactions_clean.company_id' AS relation, company_id AS k,
           company_id IN (SELECT company_id FROM companies WHERE company_id IS NOT NULL) AS found
    FROM tx_clean WHERE company_id IS NOT NULL
    UNION ALL SELECT 'fk:transactions_clean.card_id', card_id,
           card_id IN (SELECT id FROM credit_cards WHERE id IS NOT NULL)
    FROM tx_clean WHERE card_id IS NOT NULL
    UNION ALL SELECT 'fk:transactions_clean.user_id', CAST(user_id AS VARCHAR),
           CAST(user_id AS VARCHAR) IN (SELECT k FROM users_clean WHERE k IS NOT NULL)
    FROM tx_clean WHERE user_id IS NOT NULL
    UNION ALL SELECT 'fk:credit_cards_clean.user_id', k, k IN (SELECT k FROM users_clean WHERE k IS NOT NULL)
    FROM (SELECT COALESCE(CAST(CASE WHEN regexp_full_match(trim(user_id), '[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS VARCHAR), user_id) AS k
          FROM credit_cards) WHERE k IS NOT NULL
    UNION ALL SELECT 'fk:transactions_clean.product_ids', CAST(item AS VARCHAR),
           CAST(item AS VARCHAR) IN (SELECT k FROM products_clean WHERE k IS NOT NULL)
    FROM (SELECT unnest(product_ids) AS item FROM tx_clean) WHERE item IS NOT NULL
)
SELECT relation, k AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM pk GROUP BY relation, k HAVING k IS NULL OR count(*) > 1
UNION ALL
SELECT relation, k, CAST(count(*) AS BIGINT) FROM fk WHERE NOT found GROUP BY relation, k

-- snippet: BRONZE_COUNTS
SELECT 'transactions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM transactions
UNION ALL SELECT 'companies', count(*) FROM companies
UNION ALL SELECT 'credit_cards', count(*) FROM credit_cards
UNION ALL SELECT 'users', (SELECT count(*) FROM european_users) + (SELECT count(*) FROM american_users)
UNION ALL SELECT 'products', count(*) FROM products

-- snippet: SILVER_COUNTS
SELECT 'transactions_clean' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM transactions
UNION ALL SELECT 'products_clean', count(*) FROM products
UNION ALL SELECT 'users_combined', (SELECT count(*) FROM european_users) + (SELECT count(*) FROM american_users)
UNION ALL SELECT 'companies_clean', count(*) FROM companies
UNION ALL SELECT 'credit_cards_clean', count(*) FROM credit_cards

-- snippet: GOLD_COUNTS
WITH @TX@, @CO@, @PRODUCTS@, @ITEMS@,
ranked AS (
    SELECT card_id, row_number() OVER (PARTITION BY card_id ORDER BY ts DESC NULLS LAST, id DESC) AS rn
    FROM tx
)
SELECT 'marketing_kpis' AS table_name,
       CAST((SELECT count(DISTINCT co.company_id) FROM tx JOIN co ON tx.business_id = co.company_id
             WHERE tx.approved) AS BIGINT) AS row_count
UNION ALL SELECT 'product_sales_ranking', (SELECT count(*) FROM prod)
UNION ALL SELECT 'credit_card_status', (SELECT count(DISTINCT COALESCE(card_id, '<null>')) FROM tx)
UNION ALL SELECT 'fact_transactions', (SELECT count(*) FROM transactions)
UNION ALL SELECT 'daily_sales', (SELECT count(DISTINCT day) FROM tx)
UNION ALL SELECT 'transactions_flat', (SELECT count(*) FROM items JOIN prod ON items.product_id = prod.product_id)
