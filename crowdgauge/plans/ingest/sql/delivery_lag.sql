WITH lags AS (
    SELECT
        device,
        CAST(log_date - CAST(event_timestamp AS DATE) AS INTEGER) AS lag_days,
        cume_dist() OVER (PARTITION BY device ORDER BY lag_days) AS share_within
    FROM activity_logs WHERE event_timestamp IS NOT NULL
)
SELECT device, lag_days, count(*) AS events, share_within FROM lags GROUP BY ALL
