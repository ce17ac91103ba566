SELECT
    post_id,
    nullif(title, '') AS title,
    coalesce(nullif(selftext, ''), 'No text') AS post_text,
    nullif(author, '') AS author,
    CAST(make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000) AS VARCHAR) AS post_date,
    score AS upvotes,
    nullif(community.display_name, '') AS community
FROM forum_posts
