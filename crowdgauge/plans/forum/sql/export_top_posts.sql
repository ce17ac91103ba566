WITH latest AS (
    SELECT * FROM forum_posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
)
SELECT
    CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, post_id) AS INTEGER) AS position,
    post_id,
    title,
    coalesce(nullif(selftext, ''), 'No text') AS post_text,
    author,
    CAST(make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000) AS VARCHAR) AS post_date,
    score AS upvotes,
    community.display_name AS community
FROM latest
WHERE latest.community.display_name IN ('remotework', 'workfromhome')
QUALIFY position <= 200
