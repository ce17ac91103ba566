WITH counts AS (
    SELECT column_name, value, count(value) AS n
    -- The extra row of nulls lists the columns of an empty table too.
    FROM (SELECT * FROM activity_logs UNION ALL BY NAME SELECT NULL AS user_id)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (action, device, region, session_id))
    GROUP BY ALL
)
SELECT
    column_name,
    CAST(sum(n) AS BIGINT) AS value_count,
    count(value) AS distinct_count,
    first(value ORDER BY n DESC, value) AS top_value,
    max(n) AS top_count
FROM counts
GROUP BY column_name
