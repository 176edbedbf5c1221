WITH pieces AS (
    SELECT DISTINCT id, trim(piece) AS product_id
    FROM (SELECT id, unnest(string_split(product_ids, ',')) AS piece FROM transactions)
),
catalogue AS (SELECT DISTINCT ON (id) id, product_name FROM products)
SELECT catalogue.id AS product_id, catalogue.product_name, CAST(count(*) AS BIGINT) AS total_sells
FROM pieces JOIN catalogue ON pieces.product_id = catalogue.id
GROUP BY catalogue.id, catalogue.product_name
