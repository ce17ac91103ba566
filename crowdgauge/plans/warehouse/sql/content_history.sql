WITH calendar AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n
    FROM content_snapshots GROUP BY snapshot_date
),
items AS (
    SELECT * FROM content_snapshots JOIN calendar USING (snapshot_date) WHERE content_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY n, content_id ORDER BY title DESC, category DESC, length DESC, artist DESC
    ) = 1
),
islands AS (
    SELECT
        *,
        n - row_number() OVER (PARTITION BY content_id, title, category, length, artist ORDER BY n)
            AS island
    FROM items
),
runs AS (
    SELECT
        content_id, title, category, length, artist, island,
        min(snapshot_date) AS valid_from,
        max(n) + 1 AS n
    FROM islands GROUP BY ALL
)
SELECT
    content_id,
    CAST(row_number() OVER (PARTITION BY content_id ORDER BY valid_from) AS INTEGER) AS version,
    title, category, length, artist, valid_from,
    snapshot_date AS valid_to
FROM runs LEFT JOIN calendar USING (n)
