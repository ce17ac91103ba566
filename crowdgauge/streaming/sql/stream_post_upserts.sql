SELECT
    post_id,
    title,
    coalesce(nullif(selftext, ''), 'No text') AS post_text,
    author,
    score AS upvotes,
    community.display_name AS community,
    min(fetched_at) OVER (PARTITION BY post_id) AS first_fetched_at,
    fetched_at AS last_fetched_at
FROM forum_posts
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
