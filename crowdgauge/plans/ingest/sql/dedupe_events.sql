SELECT * EXCLUDE (log_date), min(log_date) AS log_date, count(*) AS copies
FROM activity_logs
GROUP BY user_id, content_id, action, event_timestamp, device, region, session_id
