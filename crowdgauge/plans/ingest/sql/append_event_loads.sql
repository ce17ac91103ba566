WITH added AS (
    SELECT
        CAST(event_timestamp AS DATE) AS event_date,
        CASE
            WHEN log_date <= DATE '2024-03-14' THEN 1
            WHEN log_date <= DATE '2024-03-28' THEN 2
            ELSE 3
        END AS load_no,
        count(*) AS rows_added
    FROM activity_logs
    GROUP BY ALL
)
SELECT *, CAST(sum(rows_added) OVER so_far AS BIGINT) AS rows_after
FROM added
WINDOW so_far AS (PARTITION BY event_date ORDER BY load_no)
