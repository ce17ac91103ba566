SELECT
    post_id,
    min(fetched_at) AS first_fetched_at,
    max(fetched_at) AS last_fetched_at,
    last(score ORDER BY fetched_at) - first(score ORDER BY fetched_at) AS upvotes_gained,
    last(body ORDER BY fetched_at) <> first(body ORDER BY fetched_at) AS body_changed
FROM (SELECT *, coalesce(selftext, '') AS body FROM forum_posts)
GROUP BY post_id
HAVING count(DISTINCT fetched_at) > 1
