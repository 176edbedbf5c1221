WITH @PRODUCTS@,
base AS (SELECT row_number() OVER () AS rid, product_ids FROM transactions),
pieces AS (SELECT rid, trim(unnest(string_split(product_ids, ','))) AS piece FROM base),
sets AS (
    SELECT DISTINCT pieces.rid, prod.product_id
    FROM pieces JOIN prod
      ON regexp_full_match(pieces.piece, '[+-]?[0-9]+')
     AND TRY_CAST(pieces.piece AS BIGINT) = prod.product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(count(*) AS BIGINT) AS baskets
FROM sets a JOIN sets b ON a.rid = b.rid AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 10
