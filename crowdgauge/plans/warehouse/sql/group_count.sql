WITH facts AS (
    SELECT * FROM activity_logs
    WHERE action IS NOT NULL AND device IS NOT NULL AND region IS NOT NULL
),
cells AS (
    SELECT
        CAST(event_timestamp AS DATE) AS play_date,
        region,
        CAST(hour(event_timestamp) AS INTEGER) AS peak_hour,
        count(*) AS play_count
    FROM facts WHERE action = 'play' GROUP BY ALL
)
SELECT * FROM cells
