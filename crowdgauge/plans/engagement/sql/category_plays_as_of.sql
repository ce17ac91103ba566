WITH plays AS (
    SELECT
        CAST(event_timestamp AS DATE) AS play_date,
        content_id,
        (
            SELECT max(snapshot_date) FROM (SELECT DISTINCT snapshot_date FROM content_snapshots)
            WHERE snapshot_date <= event_timestamp
        ) AS snapshot_date
    FROM activity_logs WHERE action = 'play' AND event_timestamp IS NOT NULL
),
categories AS (
    SELECT snapshot_date, content_id, max(category) AS category FROM content_snapshots GROUP BY ALL
)
SELECT play_date, category, count(*) AS plays
FROM plays LEFT JOIN categories USING (snapshot_date, content_id)
GROUP BY ALL
