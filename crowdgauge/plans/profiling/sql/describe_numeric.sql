WITH numbers AS (
    SELECT column_name, CASE WHEN NOT isnan(value) THEN value END AS value
    FROM (
        SELECT CAST(COLUMNS(* EXCLUDE (l_returnflag, l_linestatus, l_shipdate)) AS DOUBLE)
        -- The extra row of nulls lists the columns of an empty table too.
        FROM (SELECT * FROM lineitem UNION ALL BY NAME SELECT NULL AS l_orderkey)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(value) AS value_count,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q25,
    quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75,
    max(value) AS max_value
FROM numbers
GROUP BY column_name
