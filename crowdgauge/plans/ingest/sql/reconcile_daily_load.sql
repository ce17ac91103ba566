SELECT
    log_date,
    count(*) AS raw_rows,
    count(*) FILTER (action IS NOT NULL AND device IS NOT NULL AND region IS NOT NULL) AS fact_rows,
    count(*) FILTER (action IS NULL OR device IS NULL OR region IS NULL) AS dropped_rows,
    count(*) - count(DISTINCT a) AS repeated_rows,
    count(*) FILTER (CAST(event_timestamp AS DATE) < log_date) AS late_rows,
    count(*) FILTER (CAST(event_timestamp AS DATE) > log_date) AS early_rows,
    count(*) FILTER (event_timestamp IS NULL) AS untimed_rows,
    count(a.content_id) - count(listed.content_id) AS orphan_rows
FROM activity_logs a
LEFT JOIN (SELECT DISTINCT content_id FROM content_metadata) listed
    ON listed.content_id = a.content_id
GROUP BY log_date
