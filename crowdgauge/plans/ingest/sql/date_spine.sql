WITH days AS (
    SELECT CAST(unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY)) AS DATE)
        AS day
    FROM activity_logs
)
SELECT day AS log_date, strftime(day, '%Y/%m/%d') AS day_path, count(a.log_date) AS events
FROM days LEFT JOIN activity_logs a ON a.log_date = day
GROUP BY day
