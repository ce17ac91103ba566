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
)
SELECT
    column_name,
    value,
    count(*) AS value_count,
    round(1000 * count(*) / sum(count(*)) OVER (PARTITION BY column_name)) / 10 AS "percent"
FROM answers
WHERE value IS NOT NULL AND column_name NOT IN (
    'age', 'years_of_experience', 'hours_worked_per_week', 'number_of_virtual_meetings',
    'productivity_change'
)
GROUP BY column_name, value
