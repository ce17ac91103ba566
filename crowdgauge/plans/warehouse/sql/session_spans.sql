WITH facts AS (
    SELECT * FROM activity_logs
    WHERE action IS NOT NULL AND device IS NOT NULL AND region IS NOT NULL
      AND log_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-28'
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
SELECT * FROM spans
