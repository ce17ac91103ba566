SELECT
    session_id,
    min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at,
    CAST(floor(epoch(max(event_timestamp))) - floor(epoch(min(event_timestamp))) AS BIGINT)
        AS session_length_seconds,
    count(*) AS events,
    count(*) FILTER (action = 'play') AS plays
FROM activity_logs
WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY session_id
