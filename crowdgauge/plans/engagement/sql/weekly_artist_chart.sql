WITH totals AS (
    SELECT CAST(date_trunc('week', event_timestamp) AS DATE) AS week_start, region, artist,
        count(*) AS plays
    FROM activity_logs
    JOIN (SELECT DISTINCT content_id, artist FROM content_metadata) USING (content_id)
    WHERE action = 'play' AND event_timestamp IS NOT NULL AND region IS NOT NULL
      AND artist IS NOT NULL
    GROUP BY ALL
),
chart AS (
    SELECT week_start, region, CAST(row_number() OVER best AS INTEGER) AS position, artist, plays
    FROM totals
    WINDOW best AS (PARTITION BY week_start, region ORDER BY plays DESC, artist)
    QUALIFY position <= 10
)
SELECT c.*, p.position AS previous_position
FROM chart c
LEFT JOIN chart p ON p.week_start = c.week_start - 7 AND p.region = c.region AND p.artist = c.artist
