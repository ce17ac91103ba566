SELECT
    column_name,
    value,
    count(*) AS value_count,
    first(value) OVER spellings AS usual_value,
    first(count(*)) OVER spellings AS usual_count
FROM activity_logs UNPIVOT (value FOR column_name IN (action, device, region))
GROUP BY column_name, value
WINDOW spellings AS (PARTITION BY column_name, lower(trim(value)) ORDER BY count(*) DESC, value)
QUALIFY value <> usual_value
