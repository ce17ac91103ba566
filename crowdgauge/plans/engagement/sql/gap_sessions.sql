WITH marked AS (
    SELECT
        *,
        lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp)
            >= event_timestamp - INTERVAL 1800 SECOND AS continues
    FROM activity_logs WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY event_timestamp)
            AS n
    FROM marked
)
SELECT
    user_id,
    CAST(n AS INTEGER) AS session_no,
    min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at,
    count(*) AS events,
    count(DISTINCT session_id) AS session_labels
FROM numbered
GROUP BY user_id, n
