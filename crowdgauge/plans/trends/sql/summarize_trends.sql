WITH series AS (
    SELECT * EXCLUDE (is_partial) FROM interest_over_time
    WHERE remote_work IS NOT NULL AND work_from_home IS NOT NULL
      AND remote_job IS NOT NULL AND hybrid_work IS NOT NULL
),
regions AS (
    SELECT * FROM interest_by_region
    WHERE geo_name IS NOT NULL AND remote_work IS NOT NULL AND work_from_home IS NOT NULL
      AND remote_job IS NOT NULL AND hybrid_work IS NOT NULL
      AND (remote_work <> 0 OR work_from_home <> 0 OR remote_job <> 0 OR hybrid_work <> 0)
),
kept AS (
    SELECT * FROM regions
    QUALIFY row_number() OVER (
        PARTITION BY geo
        ORDER BY remote_work DESC, geo_name, work_from_home DESC, remote_job DESC, hybrid_work DESC
    ) <= 20
)
SELECT
    geo,
    'mean' AS section,
    keyword,
    0 AS position,
    NULL AS geo_name,
    round(100 * sum(interest) / count(*)) / 100 AS value
FROM series UNPIVOT (interest FOR keyword IN (remote_work, work_from_home, remote_job, hybrid_work))
GROUP BY geo, keyword
UNION ALL
SELECT geo, 'top_region', keyword, CAST(row_number() OVER best AS INTEGER) AS n, geo_name, interest
FROM kept UNPIVOT (interest FOR keyword IN (remote_work, work_from_home, remote_job, hybrid_work))
WINDOW best AS (PARTITION BY geo, keyword ORDER BY interest DESC, geo_name)
QUALIFY n <= 5
