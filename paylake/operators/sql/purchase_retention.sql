WITH @TX@,
months AS (
    SELECT DISTINCT user_num, CAST(date_trunc('month', day) AS DATE) AS month
    FROM tx WHERE approved AND ts IS NOT NULL AND user_num IS NOT NULL
),
cohorts AS (SELECT user_num, min(month) AS cohort_month FROM months GROUP BY user_num),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       CAST(any_value(cohort_size) AS BIGINT) AS cohort_size, CAST(count(*) AS BIGINT) AS active_users,
       count(*) / any_value(cohort_size) AS retention
FROM months JOIN cohorts USING (user_num) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
