SELECT *, CAST(date_trunc('week', event_timestamp) AS DATE) AS week_start FROM activity_logs
