WITH items AS (
    SELECT
        list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
        ) AS f
    FROM content_lines
    WHERE delivery = (SELECT max(delivery) FROM content_lines) AND line_no <> 1 AND line <> ''
)
SELECT
    CASE WHEN regexp_full_match(f[1], '[+-]?\d+') THEN try_cast(f[1] AS BIGINT) END AS content_id,
    nullif(f[2], '') AS title,
    nullif(f[3], '') AS category,
    CASE WHEN regexp_full_match(f[4], '[+-]?\d+') THEN try_cast(f[4] AS INTEGER) END AS length,
    nullif(f[5], '') AS artist
FROM items
