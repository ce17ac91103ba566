SELECT post_id, fetched_at, coalesce(nullif(selftext, ''), 'No text') AS post_text FROM forum_posts
