WITH latest AS (
    SELECT * FROM forum_posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
)
SELECT
    community.display_name AS community,
    strftime(make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000), '%Y-%m') AS month,
    count(*) AS posts,
    count(DISTINCT author) AS authors,
    count(*) FILTER (coalesce(selftext, '') = '') AS empty_posts,
    avg(score) AS mean_upvotes,
    median(CAST(score AS DOUBLE)) AS median_upvotes,
    first(post_id ORDER BY score DESC, post_id) FILTER (score IS NOT NULL) AS top_post_id
FROM latest
WHERE latest.community.display_name IS NOT NULL
GROUP BY 1, 2
