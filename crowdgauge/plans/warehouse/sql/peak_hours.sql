WITH facts AS (
    SELECT * FROM activity_logs
    WHERE action IS NOT NULL AND device IS NOT NULL AND region IS NOT NULL
      AND log_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-28'
),
cells AS (
    SELECT
        CAST(event_timestamp AS DATE) AS play_date,
        region,
        CAST(hour(event_timestamp) AS INTEGER) AS peak_hour,
        count(*) AS play_count
    FROM facts WHERE action = 'play' GROUP BY ALL
)
SELECT CAST(row_number() OVER busiest AS INTEGER) AS position, *
FROM cells
WINDOW busiest AS (ORDER BY play_count DESC, play_date NULLS FIRST, region, peak_hour NULLS FIRST)
QUALIFY position <= 10
