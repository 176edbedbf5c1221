WITH @TX@
SELECT day AS transaction_date, CAST(sum(amt) AS DECIMAL(28,2)) AS total_income
FROM tx WHERE year(day) = 2021
GROUP BY day ORDER BY sum(amt) DESC, day LIMIT 5
