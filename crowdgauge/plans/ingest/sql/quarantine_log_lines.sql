WITH judged AS (
    SELECT
        * EXCLUDE (f),
        CASE
            WHEN line = '' THEN 'empty_line'
            WHEN len(f) <> 7 THEN 'field_count'
            WHEN f[1] <> '' AND NOT (
                regexp_full_match(f[1], '[+-]?\d+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
            ) THEN 'bad_user_id'
            WHEN f[2] <> '' AND NOT (
                regexp_full_match(f[2], '[+-]?\d+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
            ) THEN 'bad_content_id'
            WHEN f[4] <> '' AND NOT (
                regexp_full_match(f[4], '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND try_cast(f[4] AS TIMESTAMP) IS NOT NULL
            ) THEN 'bad_timestamp'
            WHEN '' IN (f[3], f[5], f[6]) THEN 'missing_dimension'
        END AS reason
    FROM (SELECT *, string_split(line, ',') AS f FROM log_lines WHERE line_no <> 1)
)
SELECT * FROM judged WHERE reason IS NOT NULL
