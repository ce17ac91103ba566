SELECT
    title,
    coalesce(nullif(selftext, ''), 'No text') AS post_text,
    author,
    CAST(make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000) AS VARCHAR) AS post_date,
    score AS upvotes,
    community.display_name AS community
FROM forum_posts
