SELECT *, CAST(hour(event_timestamp) AS INTEGER) AS hour FROM activity_logs
