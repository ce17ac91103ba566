SELECT avg(score) AS mean_upvotes FROM forum_posts
