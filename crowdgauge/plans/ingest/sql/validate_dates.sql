SELECT
    CASE
        WHEN NOT regexp_full_match(folder, '\d{4}-\d{2}-\d{2}') THEN 'bad_format'
        WHEN folder[6:7] NOT BETWEEN '01' AND '12' THEN 'bad_month'
        WHEN try_cast(folder AS DATE) IS NULL THEN 'bad_day'
        ELSE 'ok'
    END AS status,
    count(DISTINCT folder) AS folders,
    count(*) AS line_count
FROM log_lines
GROUP BY ALL
