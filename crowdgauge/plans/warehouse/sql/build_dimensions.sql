SELECT
    dimension,
    CAST(row_number() OVER (PARTITION BY dimension ORDER BY value NULLS FIRST) AS INTEGER) AS id,
    value
FROM activity_logs UNPIVOT INCLUDE NULLS (value FOR dimension IN (action, device, region))
GROUP BY dimension, value
