WITH @TX@, @PRODUCTS@, @ITEMS@,
flat AS (
    SELECT items.id AS transaction_id, items.day AS timestamp, items.amt AS total_ticket,
           prod.product_id AS product_sku, prod.product_name,
           prod.price_num AS product_price,
           CAST(round(prod.price_num * 1.21, 2) AS DECIMAL(18,2)) AS product_price_tax_inc
    FROM items JOIN prod ON items.product_id = prod.product_id
)
SELECT * FROM flat
