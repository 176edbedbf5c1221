WITH @TX@, @CO@,
sold AS (
    SELECT CAST(date_trunc('month', tx.ts) AS DATE) AS sales_month, co.country, co.merchant_category,
           tx.amt, tx.approved, tx.user_id
    FROM tx JOIN co ON tx.business_id = co.company_id WHERE tx.ts IS NOT NULL
)
SELECT concat_ws(',', CASE WHEN grouping(sales_month) = 0 THEN 'sales_month' END,
                 CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(merchant_category) = 0 THEN 'merchant_category' END) AS grouped_by,
       sales_month, country, merchant_category, count(*) AS transactions,
       CAST(sum(amt) AS DECIMAL(28,2)) AS total_sales,
       CAST(COALESCE(sum(amt) FILTER (approved), 0) AS DECIMAL(28,2)) AS approved_sales,
       count(DISTINCT user_id) AS users
FROM sold GROUP BY CUBE (sales_month, country, merchant_category)
