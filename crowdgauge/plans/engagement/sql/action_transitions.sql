WITH steps AS (
    SELECT
        action AS from_action,
        lead(action) OVER in_time AS to_action,
        floor(epoch(lead(event_timestamp) OVER in_time)) - floor(epoch(event_timestamp)) AS gap
    FROM activity_logs
    WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL AND action IS NOT NULL
    WINDOW in_time AS (PARTITION BY session_id ORDER BY event_timestamp, action = 'play', action)
)
SELECT
    from_action,
    to_action,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_action) AS share,
    avg(gap) AS mean_gap_seconds
FROM steps
GROUP BY from_action, to_action
