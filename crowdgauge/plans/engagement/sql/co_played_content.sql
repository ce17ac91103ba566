WITH members AS (
    SELECT session_id, content_id, count(*) OVER (PARTITION BY content_id) AS sessions
    FROM activity_logs
    WHERE action = 'play' AND session_id IS NOT NULL AND content_id IS NOT NULL
    GROUP BY session_id, content_id
),
pairs AS (
    SELECT
        a.content_id,
        b.content_id AS other_content_id,
        count(*) AS shared_sessions,
        count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM members a JOIN members b ON a.session_id = b.session_id AND a.content_id <> b.content_id
    GROUP BY a.content_id, b.content_id, a.sessions, b.sessions
    HAVING count(*) >= 2
)
SELECT content_id, CAST(row_number() OVER nearest AS INTEGER) AS position, * EXCLUDE (content_id)
FROM pairs
WINDOW nearest AS (PARTITION BY content_id ORDER BY similarity DESC, other_content_id)
QUALIFY position <= 5
