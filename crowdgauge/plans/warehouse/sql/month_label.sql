SELECT *, strftime(event_timestamp, '%Y-%m') AS month FROM activity_logs
