WITH latest AS (
    SELECT * FROM forum_posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
),
tokens AS (
    SELECT post_id, unnest(regexp_extract_all(text, '[\pL\pN]+(?:[-./_][\pL\pN]+)*')) AS word
    FROM (SELECT post_id, unnest([title, selftext]) AS text FROM latest)
),
counts AS (
    SELECT post_id, lower(word) AS word, count(*) AS f
    FROM tokens
    WHERE NOT regexp_matches(word, '[-./_]') AND lower(word) NOT IN (SELECT word FROM stop_words)
    GROUP BY 1, 2
),
postings AS (
    SELECT
        *,
        (SELECT count(*) FROM latest) AS posts,
        count(*) OVER (PARTITION BY word) AS holders,
        sum(f) OVER (PARTITION BY post_id) / sum(f) OVER () AS length_share
    FROM counts
),
terms AS (
    SELECT keyword, unnest(string_split(keyword, ' ')) AS word
    FROM unnest(['remote work', 'work from home', 'remote job', 'hybrid work']) AS asked(keyword)
),
scored AS (
    SELECT keyword, post_id, round(sum(
        ln(1 + (posts - holders + 0.5) / (holders + 0.5))
        * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length_share * posts))
    ), 6) AS relevance
    FROM postings JOIN terms USING (word)
    GROUP BY ALL
)
SELECT keyword, CAST(row_number() OVER best AS INTEGER) AS position, post_id, relevance
FROM scored
WINDOW best AS (PARTITION BY keyword ORDER BY relevance DESC, post_id)
QUALIFY position <= 200
