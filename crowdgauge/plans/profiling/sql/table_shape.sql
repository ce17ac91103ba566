SELECT
    count(*) AS "rows",
    (SELECT CAST(count(*) - 1 AS INTEGER) FROM (DESCRIBE employee_survey)) AS "columns"
FROM employee_survey
