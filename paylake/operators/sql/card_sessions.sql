WITH @TX@,
rows_ AS (SELECT card_id, ts, amt FROM tx WHERE card_id IS NOT NULL AND ts IS NOT NULL),
gaps AS (
    SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY card_id ORDER BY ts) IS NULL
                     OR ts - lag(ts) OVER (PARTITION BY card_id ORDER BY ts) > INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS starts
    FROM rows_
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY card_id ORDER BY ts, starts DESC
                                          ROWS UNBOUNDED PRECEDING) AS sid FROM gaps)
SELECT card_id, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(amt) AS DECIMAL(28,2)) AS total_amount
FROM numbered GROUP BY card_id, sid
