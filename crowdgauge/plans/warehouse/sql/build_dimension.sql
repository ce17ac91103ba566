SELECT CAST(row_number() OVER (ORDER BY device NULLS FIRST) AS INTEGER) AS device_id, device
FROM activity_logs
GROUP BY device
