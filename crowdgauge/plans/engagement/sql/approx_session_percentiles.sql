WITH facts AS (
    SELECT * FROM activity_logs WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
),
spans AS (
    SELECT
        session_id,
        CAST(date_trunc('week', event_timestamp) AS DATE) AS week_start,
        count(*) AS events,
        CAST(floor(epoch(max(event_timestamp))) - floor(epoch(min(event_timestamp))) AS BIGINT)
            AS session_length_seconds
    FROM facts GROUP BY ALL
)
SELECT
    week_start,
    count(*) AS sessions,
    quantile_disc(session_length_seconds, 0.5) AS p50_seconds,
    quantile_disc(session_length_seconds, 0.9) AS p90_seconds,
    quantile_disc(session_length_seconds, 0.99) AS p99_seconds
FROM spans
GROUP BY week_start
