WITH text_columns AS (
    SELECT column_name FROM (DESCRIBE employee_survey) WHERE column_type = 'VARCHAR'
),
observed AS (
    SELECT column_name, value, productivity_change AS outcome, count(*) AS n
    FROM employee_survey UNPIVOT (value FOR column_name IN (
        job_role, industry, employer, work_location, stress_level, support_program
    ))
    WHERE value NOT IN ('', 'NA', 'None', 'NaN') AND outcome NOT IN ('', 'NA', 'None', 'NaN')
    GROUP BY ALL
),
grid AS (
    SELECT column_name, value, outcome, total, r.n * c.n / total AS expected
    FROM (SELECT column_name, value, sum(n) AS n FROM observed GROUP BY ALL) r
    JOIN (SELECT column_name, outcome, sum(n) AS n FROM observed GROUP BY ALL) c USING (column_name)
    JOIN (SELECT column_name, sum(n) AS total FROM observed GROUP BY ALL) USING (column_name)
),
tests AS (
    SELECT
        column_name,
        total,
        count(DISTINCT value) AS levels,
        least(count(DISTINCT value), count(DISTINCT outcome)) - 1 AS freedom,
        sum(power(coalesce(n, 0) - expected, 2) / expected) AS chi
    FROM grid LEFT JOIN observed USING (column_name, value, outcome)
    GROUP BY column_name, total
)
SELECT
    column_name,
    CAST(coalesce(total, 0) AS BIGINT) AS row_count,
    coalesce(levels, 0) AS levels,
    CASE WHEN freedom > 0 THEN chi END AS chi_square,
    CASE WHEN freedom > 0 THEN sqrt(chi / (total * freedom)) END AS cramers_v
FROM text_columns LEFT JOIN tests USING (column_name)
WHERE column_name <> 'productivity_change'
