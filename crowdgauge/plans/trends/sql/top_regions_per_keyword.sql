WITH regions AS (
    SELECT * FROM interest_by_region
    WHERE geo_name IS NOT NULL AND remote_work IS NOT NULL AND work_from_home IS NOT NULL
      AND remote_job IS NOT NULL AND hybrid_work IS NOT NULL
      AND (remote_work <> 0 OR work_from_home <> 0 OR remote_job <> 0 OR hybrid_work <> 0)
)
SELECT geo, keyword, CAST(row_number() OVER best AS INTEGER) AS position, geo_name, interest
FROM regions
UNPIVOT (interest FOR keyword IN (remote_work, work_from_home, remote_job, hybrid_work))
WINDOW best AS (PARTITION BY geo, keyword ORDER BY interest DESC, geo_name)
QUALIFY position <= 5
