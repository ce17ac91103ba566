WITH days AS (
    SELECT DISTINCT user_id, CAST(event_timestamp AS DATE) AS day
    FROM activity_logs WHERE event_timestamp IS NOT NULL
),
islands AS (
    SELECT user_id, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER)
        AS start
    FROM days
),
streaks AS (
    SELECT user_id, max(n) AS streak
    FROM (SELECT user_id, count(*) AS n FROM islands GROUP BY user_id, start) GROUP BY user_id
),
devices AS (
    SELECT user_id, device AS main_device FROM activity_logs WHERE device IS NOT NULL
    GROUP BY user_id, device
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, device) = 1
),
categories AS (
    SELECT user_id, category AS top_category
    FROM activity_logs
    JOIN (SELECT DISTINCT content_id, category FROM content_metadata) USING (content_id)
    WHERE action = 'play' AND category IS NOT NULL
    GROUP BY user_id, category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1
)
SELECT
    user_id,
    min(event_timestamp) AS first_seen,
    max(event_timestamp) AS last_seen,
    count(DISTINCT CAST(event_timestamp AS DATE)) AS active_days,
    coalesce(streak, 0) AS longest_streak,
    count(DISTINCT session_id) AS sessions,
    count(*) FILTER (action = 'play') AS plays,
    main_device,
    top_category
FROM activity_logs
LEFT JOIN streaks USING (user_id)
LEFT JOIN devices USING (user_id)
LEFT JOIN categories USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id, streak, main_device, top_category
