SELECT CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS BIGINT) END AS user_id,
       name, surname, phone, email, birth_date, country, city, postal_code, address, signup_date, user_segment, income_band, 'european' AS origin FROM european_users
UNION ALL
SELECT CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS BIGINT) END AS user_id,
       name, surname, phone, email, birth_date, country, city, postal_code, address, signup_date, user_segment, income_band, 'american' AS origin FROM american_users
