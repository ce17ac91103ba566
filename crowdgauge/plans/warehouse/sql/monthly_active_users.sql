WITH facts AS (
    SELECT * FROM activity_logs
    WHERE action IS NOT NULL AND device IS NOT NULL AND region IS NOT NULL
      AND log_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-28'
),
audiences AS (
    SELECT strftime(event_timestamp, '%Y-%m') AS month, region,
        count(DISTINCT user_id) AS active_users
    FROM facts WHERE log_date < DATE '2024-03-28' GROUP BY ALL
)
SELECT
    *,
    CAST(row_number() OVER (ORDER BY month NULLS FIRST, active_users DESC, region) AS INTEGER)
        AS position
FROM audiences
