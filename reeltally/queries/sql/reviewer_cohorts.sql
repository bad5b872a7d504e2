WITH placed AS (
    SELECT user_id, CAST(date_trunc('month', rated_at) AS DATE) AS active_month,
           CAST(date_trunc('month', min(rated_at) OVER (PARTITION BY user_id)) AS DATE) AS cohort_month
    FROM reviews WHERE user_id IS NOT NULL AND rated_at IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM placed GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, active_month) AS INT) AS months_later,
       count(*) AS review_count, count(DISTINCT user_id) AS active_users, cohort_size,
       active_users / cohort_size AS retention
FROM placed JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
