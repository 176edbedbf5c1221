SELECT 'bronze' AS layer, table_name, row_count FROM (@BRONZE_COUNTS@)
UNION ALL
SELECT 'silver', table_name, row_count FROM (@SILVER_COUNTS@)
WHERE (SELECT count(*) FROM (@GATE@)) = 0
UNION ALL
SELECT 'gold', table_name, row_count FROM (@GOLD_COUNTS@)
WHERE (SELECT count(*) FROM (@GATE@)) = 0
