WITH facts AS (
    SELECT * FROM activity_logs
    WHERE action IS NOT NULL AND device IS NOT NULL AND region IS NOT NULL
)
SELECT
    month,
    region,
    device,
    count(*) AS events,
    count(*) FILTER (action = 'play') AS plays,
    count(DISTINCT user_id) AS users,
    count(DISTINCT session_id) AS sessions
FROM (SELECT *, strftime(event_timestamp, '%Y-%m') AS month FROM facts)
WHERE event_timestamp IS NOT NULL
GROUP BY CUBE (month, region, device)
HAVING count(*) > 0
