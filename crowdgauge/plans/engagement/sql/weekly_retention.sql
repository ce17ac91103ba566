WITH weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', event_timestamp) AS DATE) AS week
    FROM activity_logs WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
),
cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM weeks GROUP BY user_id
)
SELECT
    cohort_week,
    CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later,
    count(*) AS active_users,
    cohort_users,
    count(*) / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_id)
GROUP BY cohort_week, week, cohort_users
