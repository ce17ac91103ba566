WITH facts AS (
    SELECT * FROM activity_logs
    WHERE action IS NOT NULL AND device IS NOT NULL AND region IS NOT NULL
)
SELECT strftime(event_timestamp, '%Y-%m') AS month, region, count(DISTINCT user_id) AS active_users
FROM facts
GROUP BY ALL
