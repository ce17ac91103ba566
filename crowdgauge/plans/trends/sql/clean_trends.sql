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
)
SELECT 'time' AS dataset, geo, week_date, NULL AS geo_name, * EXCLUDE (geo, week_date) FROM series
UNION ALL
SELECT 'region', geo, NULL, * EXCLUDE (geo) FROM regions
