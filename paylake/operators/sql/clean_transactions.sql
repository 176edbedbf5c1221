WITH @TX@
SELECT id AS transaction_id, card_id, business_id AS company_id, ts AS timestamp, amt AS amount,
       declined_flag AS declined,
       CASE WHEN product_ids IS NOT NULL THEN
            list_transform(string_split(product_ids, ','),
                           lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN TRY_CAST(trim(x) AS BIGINT) END)
       END AS product_ids,
       user_num AS user_id,
       CASE WHEN regexp_full_match(trim(lat), @DEC@) THEN TRY_CAST(trim(lat) AS DOUBLE) END AS lat,
       CASE WHEN regexp_full_match(trim(longitude), @DEC@) THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude
FROM tx
