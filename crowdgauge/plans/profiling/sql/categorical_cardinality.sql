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
text_columns AS (SELECT column_name FROM (DESCRIBE employee_survey) WHERE column_type = 'VARCHAR')
SELECT column_name, count(DISTINCT value) AS distinct_count
FROM text_columns LEFT JOIN answers USING (column_name)
GROUP BY column_name
