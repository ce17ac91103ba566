SELECT
    log_date,
    count(DISTINCT coalesce(hour(event_timestamp), 24)) AS files_before,
    CAST(ceil(sum(copies) / 1000000) AS BIGINT) AS files_after,
    CAST(sum(copies) AS BIGINT) AS events,
    count(*) AS distinct_events
FROM (SELECT *, count(*) AS copies FROM activity_logs GROUP BY ALL)
GROUP BY log_date
