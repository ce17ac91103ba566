WITH visits AS (
    SELECT DISTINCT
        user_id,
        CAST(event_timestamp AS DATE) AS day,
        CAST(min(event_timestamp) OVER (PARTITION BY user_id) AS DATE) AS first_day
    FROM activity_logs WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT
    event_date,
    count(DISTINCT user_id) FILTER (day = event_date) AS users_1d,
    count(DISTINCT user_id) FILTER (day > event_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    count(DISTINCT user_id) FILTER (first_day = event_date) AS new_users,
    users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT day AS event_date FROM visits)
JOIN visits ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
