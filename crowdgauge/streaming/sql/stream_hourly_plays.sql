WITH timely AS (
    SELECT DISTINCT * EXCLUDE (log_date) FROM activity_logs
    WHERE action = 'play' AND region IS NOT NULL
      AND log_date - CAST(event_timestamp AS DATE) BETWEEN 0 AND 7
)
SELECT date_trunc('hour', event_timestamp) AS hour_start, region, count(*) AS plays
FROM timely
GROUP BY ALL
