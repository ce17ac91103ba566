WITH judged AS (
    SELECT
        log_date,
        user_id,
        user_id IS NOT NULL AND max(log_date) OVER (PARTITION BY user_id) < DATE '2024-03-15'
            AS dormant
    FROM activity_logs
)
SELECT
    log_date,
    count(*) AS events_before,
    count(*) FILTER (NOT dormant) AS events_after,
    count(DISTINCT user_id) FILTER (dormant) AS erased_users,
    count(DISTINCT user_id) FILTER (NOT dormant) AS users_after,
    bool_or(dormant) AS rewritten
FROM judged
GROUP BY log_date
