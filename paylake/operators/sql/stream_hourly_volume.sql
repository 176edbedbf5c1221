WITH @TX@
SELECT date_trunc('hour', ts) AS window_start, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(amt) AS DECIMAL(28,2)) AS total_amount
FROM tx WHERE ts IS NOT NULL GROUP BY 1
