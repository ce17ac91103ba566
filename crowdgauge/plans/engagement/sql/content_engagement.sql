WITH mentions AS (
    SELECT content_id, action, user_id, false AS listed FROM activity_logs
    UNION ALL
    SELECT content_id, NULL, NULL, true FROM content_metadata
)
SELECT
    content_id,
    bool_or(listed) AS listed,
    count(*) FILTER (action = 'play') AS plays,
    count(*) FILTER (action = 'pause') AS pauses,
    count(*) FILTER (action = 'skip') AS skips,
    count(*) FILTER (action = 'forward') AS forwards,
    count(DISTINCT user_id) FILTER (action = 'play') AS listeners,
    skips / nullif(plays, 0) AS skip_rate
FROM mentions
WHERE content_id IS NOT NULL
GROUP BY content_id
