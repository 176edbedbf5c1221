WITH checks AS (
    SELECT id, list_filter([
        CASE WHEN NOT COALESCE(regexp_full_match(trim(amount), @DEC@), false) THEN 'bad_amount' END,
        CASE WHEN product_ids IS NOT NULL AND len(list_filter(string_split(product_ids, ','),
                  lambda x: NOT regexp_full_match(trim(x), '[+-]?[0-9]+'))) > 0 THEN 'bad_basket' END,
        CASE WHEN NOT COALESCE(trim(declined) IN ('0', '1'), false) THEN 'bad_declined' END,
        CASE WHEN NOT regexp_full_match(COALESCE(timestamp, ''), @TIME@)
                  OR try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_timestamp' END,
        CASE WHEN card_id IS NULL OR business_id IS NULL OR user_id IS NULL THEN 'missing_key' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM transactions
)
SELECT id, reasons FROM checks WHERE len(reasons) > 0
