SELECT id AS transaction_id, trim(unnest(string_split(product_ids, ','))) AS product_id
FROM transactions WHERE product_ids IS NOT NULL
