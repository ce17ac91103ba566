WITH timed AS (
    SELECT *, CAST(floor(epoch(event_timestamp)) AS BIGINT) AS second
    FROM activity_logs WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
),
gaps AS (
    SELECT session_id, second, lead(second) OVER (PARTITION BY session_id ORDER BY second) - second
        AS gap
    FROM timed GROUP BY session_id, second
),
lengths AS (
    SELECT content_id, max(length) AS length
    FROM content_metadata WHERE length > 0 GROUP BY content_id
)
SELECT
    content_id,
    length,
    count(*) AS plays,
    CAST(sum(least(gap, length)) AS BIGINT) AS listened_seconds,
    listened_seconds / (plays * length) AS completion
FROM timed JOIN gaps USING (session_id, second) JOIN lengths USING (content_id)
WHERE action = 'play'
GROUP BY content_id, length
