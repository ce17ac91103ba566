WITH facts AS (
    SELECT * FROM activity_logs
    WHERE action IS NOT NULL AND device IS NOT NULL AND region IS NOT NULL
      AND log_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-28'
)
SELECT facts.*, title, category, length, artist FROM facts JOIN content_metadata USING (content_id)
