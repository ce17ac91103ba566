WITH newest AS (
    SELECT *, try_cast(folder AS DATE) AS log_date
    FROM log_lines
    WHERE regexp_full_match(folder, '\d{4}-\d{2}-\d{2}') AND try_cast(folder AS DATE) IS NOT NULL
    QUALIFY delivery = max(delivery) OVER (PARTITION BY folder)
)
SELECT log_date, nullif(string_split(line, ',')[3], '') AS action, count(*) AS events
FROM newest
WHERE line_no <> 1 AND line <> '' AND log_date BETWEEN DATE '2024-02-28' AND DATE '2024-03-12'
GROUP BY ALL
