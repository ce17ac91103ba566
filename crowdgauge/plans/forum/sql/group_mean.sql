SELECT p.community.display_name AS community, count(*) AS posts, avg(score) AS mean_upvotes
FROM forum_posts p
WHERE p.community.display_name IS NOT NULL
GROUP BY 1
