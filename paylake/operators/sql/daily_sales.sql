WITH @TX@,
daily AS (
    SELECT day AS sales_date, CAST(sum(amt) AS DECIMAL(28,2)) AS total_sales
    FROM tx WHERE day IS NOT NULL GROUP BY day
)
SELECT * FROM daily
