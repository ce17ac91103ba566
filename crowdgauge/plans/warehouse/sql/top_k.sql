WITH facts AS (
    SELECT * FROM activity_logs
    WHERE action IS NOT NULL AND device IS NOT NULL AND region IS NOT NULL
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
SELECT CAST(row_number() OVER longest AS INTEGER) AS position, *
FROM spans
WINDOW longest AS (
    ORDER BY session_length_seconds DESC NULLS LAST, session_id NULLS FIRST, week_start NULLS FIRST
)
QUALIFY position <= 10
