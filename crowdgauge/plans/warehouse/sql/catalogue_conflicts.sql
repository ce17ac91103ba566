WITH facts AS (
    SELECT * FROM activity_logs
    WHERE action IS NOT NULL AND device IS NOT NULL AND region IS NOT NULL
      AND log_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-28'
)
SELECT
    content_id,
    count(*) AS listings,
    count(DISTINCT c) AS different_listings,
    (SELECT count(*) FROM facts f WHERE f.content_id = c.content_id AND action = 'play') AS plays,
    (
        SELECT count(*) FROM facts f JOIN content_metadata USING (content_id)
        WHERE f.content_id = c.content_id AND action = 'play'
    ) // count(*) * (count(*) - 1) AS surplus_plays
FROM content_metadata c
WHERE content_id IS NOT NULL
GROUP BY content_id
HAVING count(*) > 1
