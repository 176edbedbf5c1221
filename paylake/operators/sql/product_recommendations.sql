WITH @TX@, @PRODUCTS@,
base AS (
    SELECT row_number() OVER () AS basket, product_ids,
           CASE WHEN regexp_full_match(trim(user_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS buyer
    FROM tx WHERE approved
),
sets AS (
    SELECT DISTINCT basket, buyer, prod.product_id
    FROM (SELECT basket, buyer, trim(unnest(string_split(product_ids, ','))) AS piece FROM base) b
    JOIN prod ON regexp_full_match(b.piece, '[+-]?[0-9]+') AND TRY_CAST(b.piece AS BIGINT) = prod.product_id
),
single AS (SELECT product_id, count(*) AS n FROM sets GROUP BY 1),
pairs AS (
    SELECT a.product_id, b.product_id AS neighbour, count(*) AS together
    FROM sets a JOIN sets b ON a.basket = b.basket AND a.product_id <> b.product_id GROUP BY 1, 2
),
alike AS (
    SELECT p.product_id, p.neighbour,
           CAST(round(p.together / sqrt(CAST(x.n AS DOUBLE) * y.n), 9) AS DECIMAL(28,9)) AS similarity
    FROM pairs p JOIN single x ON p.product_id = x.product_id JOIN single y ON p.neighbour = y.product_id
),
nearest AS (
    SELECT * FROM alike WHERE similarity > 0
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, neighbour) <= 20
),
bought AS (SELECT DISTINCT buyer, product_id FROM sets WHERE buyer IS NOT NULL),
scores AS (
    SELECT b.buyer AS user_id, s.neighbour AS product_id, sum(s.similarity) AS score
    FROM bought b JOIN nearest s ON b.product_id = s.product_id GROUP BY 1, 2
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INT) AS rank,
       product_id, CAST(score AS DECIMAL(28,9)) AS score
FROM scores WHERE NOT EXISTS (
    SELECT 1 FROM bought b WHERE b.buyer = scores.user_id AND b.product_id = scores.product_id)
QUALIFY rank <= 5
