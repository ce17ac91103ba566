WITH facts AS (
    SELECT * FROM activity_logs WHERE event_timestamp IS NOT NULL AND region IS NOT NULL
),
cells AS (
    SELECT
        CAST(event_timestamp AS DATE) AS play_date,
        region,
        CAST(hour(event_timestamp) AS INTEGER) AS peak_hour,
        count(*) AS play_count
    FROM facts WHERE action = 'play' GROUP BY ALL
)
SELECT *, CAST(sum(play_count) OVER (PARTITION BY play_date, region) AS BIGINT) AS day_plays
FROM cells
QUALIFY row_number() OVER (PARTITION BY play_date, region ORDER BY play_count DESC, peak_hour) = 1
