SELECT *, CAST(floor(epoch(event_timestamp)) AS BIGINT) AS seconds FROM activity_logs
