WITH @PRODUCTS@
SELECT product_id, price_num AS price, CAST(round(price_num * 1.21, 2) AS DECIMAL(18,2)) AS price_tax_inc
FROM prod
