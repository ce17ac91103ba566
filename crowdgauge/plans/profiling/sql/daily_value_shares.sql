WITH counts AS (
    SELECT log_date, column_name, value, count(*) AS value_count
    FROM activity_logs UNPIVOT (value FOR column_name IN (action, device, region))
    GROUP BY ALL
)
SELECT
    *,
    round(1000 * value_count / sum(value_count) OVER (PARTITION BY log_date, column_name)) / 10
        AS day_percent,
    round(1000 * sum(value_count) OVER all_days / sum(value_count) OVER (PARTITION BY column_name))
        / 10 AS overall_percent,
    log_date = min(log_date) OVER all_days AS is_new
FROM counts
WINDOW all_days AS (PARTITION BY column_name, value)
