SELECT
    CAST(event_timestamp AS DATE) AS event_date,
    count(*) AS entries,
    date_trunc('second', min(event_timestamp)) AS first_event,
    date_trunc('second', max(event_timestamp)) AS last_event
FROM activity_logs
GROUP BY ALL
