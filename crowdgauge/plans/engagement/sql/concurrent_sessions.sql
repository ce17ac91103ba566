WITH spans AS (
    SELECT
        CAST(event_timestamp AS DATE) AS event_date,
        region,
        session_id,
        date_trunc('second', min(event_timestamp)) AS opens,
        date_trunc('second', max(event_timestamp)) AS closes
    FROM activity_logs
    WHERE session_id IS NOT NULL AND region IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY ALL
),
seconds AS (
    SELECT event_date, region, moment, count(*) AS level, count(*) FILTER (moment = opens) AS opened
    FROM (SELECT *, unnest(generate_series(opens, closes, INTERVAL 1 SECOND)) AS moment FROM spans)
    GROUP BY ALL
)
SELECT
    event_date,
    region,
    CAST(sum(opened) AS BIGINT) AS sessions,
    max(level) AS peak_sessions,
    first(moment ORDER BY level DESC, moment) AS peak_at,
    count(*) AS busy_seconds,
    sum(level) / 86400 AS mean_sessions
FROM seconds
GROUP BY ALL
