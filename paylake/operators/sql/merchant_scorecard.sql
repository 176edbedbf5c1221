WITH @TX@
SELECT business_id AS company_id, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE approved) AS BIGINT) AS approved,
       CAST(count(*) FILTER (WHERE is_declined) AS BIGINT) AS declined,
       CAST(COALESCE(sum(amt) FILTER (WHERE approved), 0) AS DECIMAL(28,2)) AS approved_amount,
       CASE WHEN count(*) FILTER (WHERE approved OR is_declined) > 0
            THEN count(*) FILTER (WHERE is_declined) / count(*) FILTER (WHERE approved OR is_declined) END
           AS decline_rate,
       min(ts) AS first_time, max(ts) AS last_time
FROM tx WHERE business_id IS NOT NULL GROUP BY business_id
