WITH latest AS (
    SELECT * FROM forum_posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
),
weekly AS (
    SELECT geo, keyword, week_date, max(interest) AS interest
    FROM interest_over_time
    UNPIVOT (interest FOR keyword IN (remote_work, work_from_home, remote_job, hybrid_work))
    GROUP BY ALL
),
candidates AS (
    SELECT
        *,
        CAST(make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000) AS DATE) AS day,
        unnest(['remote work', 'work from home', 'remote job', 'hybrid work']) AS phrase
    FROM latest
),
mentions AS (
    SELECT
        day - CAST(dayofweek(day) AS INTEGER) AS week_date,
        replace(phrase, ' ', '_') AS keyword,
        count(*) AS posts,
        count(*) FILTER (contains(lower(title), phrase) OR contains(lower(selftext), phrase))
            AS mentioning_posts
    FROM candidates GROUP BY ALL
)
SELECT mentions.*, interest
FROM mentions LEFT JOIN (SELECT * FROM weekly WHERE geo = 'WORLD') USING (week_date, keyword)
