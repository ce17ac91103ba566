WITH facts AS (
    SELECT * FROM activity_logs
    WHERE action IS NOT NULL AND device IS NOT NULL AND region IS NOT NULL
)
SELECT
    category,
    count(*) AS play_count,
    CAST(row_number() OVER (ORDER BY count(*) DESC, category NULLS FIRST) AS INTEGER) AS position
FROM facts JOIN content_metadata USING (content_id)
WHERE action = 'play'
GROUP BY category
