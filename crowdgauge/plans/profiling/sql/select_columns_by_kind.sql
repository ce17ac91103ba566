SELECT CASE WHEN COLUMNS(*) NOT IN ('', 'NA', 'None', 'NaN') THEN COLUMNS(*) END
FROM (
    SELECT
        job_role, industry, employer, work_location, stress_level, support_program,
        productivity_change
    FROM employee_survey
)
