SELECT
    post_id,
    fetched_at,
    CAST(make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000) AS VARCHAR) AS post_date
FROM forum_posts
