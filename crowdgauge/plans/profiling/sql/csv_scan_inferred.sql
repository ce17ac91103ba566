WITH split AS (
    SELECT
        file_name,
        line_no,
        list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
        ) AS f
    FROM survey_lines WHERE line <> ''
),
header AS (SELECT arg_min(f, file_name) AS f FROM split WHERE line_no = 1),
names AS (SELECT generate_subscripts(f, 1) - 1 AS n, unnest(f) AS column_name FROM header),
cells AS (
    SELECT * FROM (
        SELECT generate_subscripts(f, 1) - 1 AS n, unnest(f) AS value FROM split WHERE line_no <> 1
    ) WHERE value NOT IN ('', 'NA', 'None', 'NaN')
)
SELECT
    CAST(n AS INTEGER) AS position,
    column_name,
    CASE
        WHEN count(value) = 0 THEN 'empty'
        WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
        WHEN bool_and(regexp_full_match(value, '[+-]?\d+')
            AND try_cast(value AS BIGINT) IS NOT NULL)
            THEN 'integer'
        WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS present,
    (SELECT count(*) FROM split WHERE line_no <> 1) - count(value) AS missing,
    CASE WHEN inferred_type IN ('integer', 'double') THEN avg(try_cast(value AS DOUBLE)) END AS mean
FROM names LEFT JOIN cells USING (n)
WHERE n > 0
GROUP BY n, column_name
