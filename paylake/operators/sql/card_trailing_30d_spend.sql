WITH @TX@,
rows_ AS (SELECT id, card_id, ts, amt FROM tx WHERE card_id IS NOT NULL AND ts IS NOT NULL)
SELECT id, card_id, ts AS timestamp, amt AS amount,
       CAST(sum(amt) OVER w AS DECIMAL(28,2)) AS spend_30d, CAST(count(*) OVER w AS BIGINT) AS count_30d
FROM rows_
WINDOW w AS (PARTITION BY card_id ORDER BY ts
             RANGE BETWEEN (INTERVAL 30 DAY - INTERVAL 1 MICROSECOND) PRECEDING AND CURRENT ROW)
