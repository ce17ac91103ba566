WITH newest AS (
    SELECT *, try_cast(folder AS DATE) AS log_date
    FROM log_lines
    WHERE regexp_full_match(folder, '\d{4}-\d{2}-\d{2}') AND try_cast(folder AS DATE) IS NOT NULL
    QUALIFY delivery = max(delivery) OVER (PARTITION BY folder)
),
delivered AS (
    SELECT
        CASE WHEN regexp_full_match(f[1], '[+-]?\d+') THEN try_cast(f[1] AS BIGINT) END AS user_id,
        CASE WHEN regexp_full_match(f[2], '[+-]?\d+') THEN try_cast(f[2] AS BIGINT) END
            AS content_id,
        nullif(f[3], '') AS action,
        CASE WHEN regexp_full_match(f[4], '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(f[4] AS TIMESTAMP) END AS event_timestamp,
        nullif(f[5], '') AS device,
        nullif(f[6], '') AS region,
        nullif(f[7], '') AS session_id,
        log_date
    FROM (
        SELECT string_split(line, ',') AS f, log_date FROM newest WHERE line_no <> 1 AND line <> ''
    )
)
SELECT * FROM delivered WHERE log_date = DATE '2024-03-01'
