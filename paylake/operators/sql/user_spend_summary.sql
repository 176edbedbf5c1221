WITH @TX@
SELECT user_num AS user_id, CAST(count(*) AS BIGINT) AS purchases,
       CAST(count(*) FILTER (WHERE approved) AS BIGINT) AS approved_purchases,
       CAST(COALESCE(sum(amt) FILTER (WHERE approved), 0) AS DECIMAL(28,2)) AS approved_spend,
       min(ts) AS first_purchase, max(ts) AS last_purchase
FROM tx WHERE user_num IS NOT NULL GROUP BY user_num
