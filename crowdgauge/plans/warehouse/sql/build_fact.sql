WITH keyed AS (
    SELECT
        *,
        CAST(dense_rank() OVER (ORDER BY action NULLS FIRST) AS INTEGER) AS action_id,
        CAST(dense_rank() OVER (ORDER BY device NULLS FIRST) AS INTEGER) AS device_id,
        CAST(dense_rank() OVER (ORDER BY region NULLS FIRST) AS INTEGER) AS region_id
    FROM activity_logs
)
SELECT user_id, content_id, event_timestamp, action_id, device_id, region_id, session_id, log_date
FROM keyed
WHERE action IS NOT NULL AND device IS NOT NULL AND region IS NOT NULL
