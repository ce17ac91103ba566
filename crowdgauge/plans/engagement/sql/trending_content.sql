WITH weeks AS (
    SELECT
        CAST(date_trunc('week', event_timestamp) AS DATE) AS week_start,
        content_id,
        count(DISTINCT user_id) AS listeners
    FROM activity_logs
    WHERE action = 'play' AND user_id IS NOT NULL AND content_id IS NOT NULL
      AND event_timestamp IS NOT NULL
    GROUP BY ALL
),
gains AS (
    SELECT w.*, coalesce(p.listeners, 0) AS previous_listeners,
        w.listeners - previous_listeners AS gain
    FROM weeks w LEFT JOIN weeks p
        ON p.week_start = w.week_start - 7 AND p.content_id = w.content_id
)
SELECT week_start, CAST(row_number() OVER best AS INTEGER) AS position, * EXCLUDE (week_start)
FROM gains
WHERE gain > 0
WINDOW best AS (PARTITION BY week_start ORDER BY gain DESC, content_id)
QUALIFY position <= 20
