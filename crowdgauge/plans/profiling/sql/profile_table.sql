WITH answers AS (
    SELECT column_name, CASE WHEN value NOT IN ('', 'NA', 'None', 'NaN') THEN value END AS value
    FROM (
        SELECT CAST(COLUMNS(* EXCLUDE (employee_id)) AS VARCHAR) FROM (
            SELECT * REPLACE (
                if(isnan(hours_worked_per_week), NULL, hours_worked_per_week)
                    AS hours_worked_per_week
            )
            FROM employee_survey
            UNION ALL BY NAME SELECT NULL AS employee_id -- lists the columns of an empty table too
        )
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
text_columns AS (SELECT column_name FROM (DESCRIBE employee_survey) WHERE column_type = 'VARCHAR'),
numbers AS (
    SELECT column_name, try_cast(value AS DOUBLE) AS value FROM answers
    WHERE column_name NOT IN (SELECT * FROM text_columns) AND column_name <> 'has_home_office'
),
described AS (
    SELECT
        column_name,
        CAST(count(value) AS DOUBLE) AS "count",
        avg(value) AS "mean",
        stddev_samp(value) AS "std",
        min(value) AS "min",
        quantile_cont(value, 0.25) AS "25%",
        quantile_cont(value, 0.5) AS "50%",
        quantile_cont(value, 0.75) AS "75%",
        max(value) AS "max"
    FROM numbers GROUP BY column_name
),
ranges AS (
    SELECT
        column_name,
        min(value) - CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS lo,
        max(value) + CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS hi,
        unnest([1, 2, 3, 4, 5, 6]) AS bin
    FROM numbers WHERE isfinite(value) GROUP BY column_name
),
bins AS (
    SELECT
        column_name,
        bin,
        lo + (bin - 1) * (hi - lo) / 6 AS lower_edge,
        lo + bin * (hi - lo) / 6 AS upper_edge,
        count(*) FILTER (least(6, 1 + floor(6 * (value - lo) / (hi - lo))) = bin) AS value_count
    FROM ranges JOIN numbers USING (column_name)
    WHERE isfinite(value)
    GROUP BY column_name, bin, lo, hi
),
binned AS (
    SELECT unnest(['age', 'years_of_experience', 'hours_worked_per_week',
        'number_of_virtual_meetings'])
),
counts AS (
    SELECT column_name, value, count(*) AS n FROM answers
    WHERE value IS NOT NULL AND column_name NOT IN (SELECT * FROM binned) GROUP BY ALL
)
SELECT 'shape' AS section, NULL AS column_name, 'rows' AS item, CAST(count(*) AS DOUBLE) AS value
FROM employee_survey
UNION ALL
SELECT 'shape', NULL, 'columns', count(*) - 1 FROM (DESCRIBE employee_survey)
UNION ALL
SELECT 'describe', column_name, item, value
FROM described UNPIVOT INCLUDE NULLS (value FOR item IN (COLUMNS(* EXCLUDE (column_name))))
UNION ALL
SELECT 'distinct', column_name, NULL, count(DISTINCT value)
FROM text_columns LEFT JOIN answers USING (column_name) GROUP BY column_name
UNION ALL
SELECT 'histogram', column_name, CAST(bin AS VARCHAR), value_count
FROM bins WHERE column_name IN (SELECT * FROM binned)
UNION ALL
SELECT 'counts', column_name, value, n FROM counts WHERE column_name = 'productivity_change'
UNION ALL
SELECT 'shares', column_name, value, round(1000 * n / sum(n) OVER (PARTITION BY column_name)) / 10
FROM counts WHERE column_name <> 'productivity_change'
