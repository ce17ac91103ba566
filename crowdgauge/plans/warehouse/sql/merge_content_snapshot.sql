WITH sides AS (
    SELECT 'old' AS side, * EXCLUDE (snapshot_date) FROM content_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM content_snapshots)
    UNION ALL
    SELECT 'new', * FROM content_metadata
),
items AS (
    SELECT * FROM sides WHERE content_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY side, content_id ORDER BY title DESC, category DESC, length DESC, artist DESC
    ) = 1
)
SELECT
    * EXCLUDE (side),
    CASE
        WHEN count(*) OVER item = 1 THEN CASE side WHEN 'new' THEN 'inserted' ELSE 'retired' END
        WHEN count(*) OVER (PARTITION BY content_id, title, category, length, artist) = 2
            THEN 'unchanged'
        ELSE 'updated'
    END AS change
FROM items
WINDOW item AS (PARTITION BY content_id)
QUALIFY side = min(side) OVER item
