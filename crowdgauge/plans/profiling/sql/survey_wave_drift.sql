WITH answers AS (
    SELECT survey_wave, column_name, value
    FROM (
        SELECT survey_wave, CAST(COLUMNS(* EXCLUDE (employee_id, survey_wave)) AS VARCHAR)
        FROM employee_survey
    )
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (survey_wave))))
    WHERE value NOT IN ('', 'NA', 'None', 'NaN')
),
comparisons AS (
    SELECT survey_wave, column_name, previous_wave, column_type IN ('INTEGER', 'DOUBLE') AS is_number
    FROM (
        SELECT survey_wave, lag(survey_wave) OVER (ORDER BY survey_wave) AS previous_wave
        FROM (SELECT DISTINCT survey_wave FROM employee_survey)
    ), (DESCRIBE employee_survey)
    WHERE previous_wave IS NOT NULL AND column_name NOT IN ('employee_id', 'survey_wave')
),
counts AS (
    SELECT
        c.survey_wave,
        c.column_name,
        if(is_number, TRY_CAST(value AS DOUBLE), NULL) AS number,
        if(is_number, NULL, value) AS text,
        count(*) FILTER (a.survey_wave = c.survey_wave) AS later,
        count(*) FILTER (a.survey_wave = c.previous_wave) AS earlier
    FROM comparisons AS c JOIN answers AS a
        ON a.column_name = c.column_name AND a.survey_wave IN (c.survey_wave, c.previous_wave)
    WHERE NOT (is_number AND value LIKE '%nan')
    GROUP BY ALL
),
gaps AS (
    SELECT
        *,
        later / sum(later) OVER whole - earlier / sum(earlier) OVER whole AS gap,
        sum(later) OVER below / sum(later) OVER whole
            - sum(earlier) OVER below / sum(earlier) OVER whole AS gap_below
    FROM counts
    WINDOW whole AS (PARTITION BY survey_wave, column_name),
        below AS (PARTITION BY survey_wave, column_name ORDER BY number)
)
SELECT
    survey_wave,
    column_name,
    previous_wave,
    CAST(coalesce(sum(later), 0) AS BIGINT) AS value_count,
    CAST(coalesce(sum(earlier), 0) AS BIGINT) AS previous_count,
    count(*) FILTER (earlier = 0) AS new_values,
    CASE WHEN value_count > 0 AND previous_count > 0
        THEN if(is_number, max(abs(gap_below)), sum(abs(gap)) / 2)
    END AS distance
FROM comparisons LEFT JOIN gaps USING (survey_wave, column_name)
GROUP BY survey_wave, column_name, previous_wave, is_number
