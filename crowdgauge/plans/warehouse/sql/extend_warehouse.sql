WITH runs AS (
    SELECT
        *,
        CASE WHEN log_date <= DATE '2024-03-14' THEN 1 WHEN log_date <= DATE '2024-03-28' THEN 2
            ELSE 3 END AS run
    FROM activity_logs
),
first_seen AS (
    SELECT
        *,
        min(run) OVER (PARTITION BY action) AS action_run,
        min(run) OVER (PARTITION BY device) AS device_run,
        min(run) OVER (PARTITION BY region) AS region_run
    FROM runs
),
keyed AS (
    SELECT
        *,
        CAST(dense_rank() OVER (ORDER BY action_run, action NULLS FIRST) AS INTEGER) AS action_id,
        CAST(dense_rank() OVER (ORDER BY device_run, device NULLS FIRST) AS INTEGER) AS device_id,
        CAST(dense_rank() OVER (ORDER BY region_run, region NULLS FIRST) AS INTEGER) AS region_id
    FROM first_seen
)
SELECT user_id, content_id, event_timestamp, action_id, device_id, region_id, session_id, log_date
FROM keyed
WHERE action IS NOT NULL AND device IS NOT NULL AND region IS NOT NULL
