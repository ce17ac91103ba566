WITH newest AS (
    SELECT *, try_cast(folder AS DATE) AS log_date
    FROM log_lines
    WHERE regexp_full_match(folder, '\d{4}-\d{2}-\d{2}') AND try_cast(folder AS DATE) IS NOT NULL
    QUALIFY delivery = max(delivery) OVER (PARTITION BY folder)
),
days AS (SELECT DATE '2024-03-01' + CAST(i AS INTEGER) AS log_date FROM range(28) AS t(i)),
counted AS (
    SELECT
        log_date,
        max(delivery) AS delivery,
        count(DISTINCT file_name) AS files,
        count(*) FILTER (line_no <> 1 AND line <> '') AS events
    FROM days LEFT JOIN newest USING (log_date) GROUP BY log_date
)
SELECT
    log_date,
    strftime(log_date, '%Y/%m/%d') AS day_path,
    CASE WHEN files = 0 THEN 'missing' WHEN events = 0 THEN 'empty' ELSE 'loaded' END AS status,
    delivery,
    files,
    events
FROM counted
