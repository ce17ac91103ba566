SELECT *, CAST(event_timestamp AS DATE) AS event_date FROM activity_logs
