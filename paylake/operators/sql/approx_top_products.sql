WITH @TX@, @ITEMS@
SELECT product_id, CAST(count(*) AS DOUBLE) AS units_estimate
FROM items GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 10
