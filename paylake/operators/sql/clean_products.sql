SELECT CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS BIGINT) END AS product_id,
       product_name AS name,
       CASE WHEN regexp_full_match(trim(price), @DEC@)
            THEN round(TRY_CAST(trim(price) AS DECIMAL(38,10)), 2)::DECIMAL(18,2) END AS price,
       colour,
       CASE WHEN regexp_full_match(trim(weight), @DEC@) THEN TRY_CAST(trim(weight) AS DOUBLE) END AS weight,
       CASE WHEN regexp_full_match(trim(substr(warehouse_id, 4)), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(substr(warehouse_id, 4)) AS BIGINT) END AS warehouse_id,
       category, brand, cost, launch_date
FROM products
