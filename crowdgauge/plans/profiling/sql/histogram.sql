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
numbers AS (
    SELECT column_name, try_cast(value AS DOUBLE) AS value FROM answers
    WHERE column_name IN (
        'age', 'years_of_experience', 'hours_worked_per_week', 'number_of_virtual_meetings'
    )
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
)
SELECT * FROM bins
