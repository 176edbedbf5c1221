WITH @TX@, @PRODUCTS@, @ITEMS@,
units AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id)
SELECT prod.product_id, prod.product_name AS name, prod.price_num AS price, prod.colour,
       CAST(COALESCE(units.n, 0) AS BIGINT) AS total_sold
FROM prod LEFT JOIN units ON prod.product_id = units.product_id
