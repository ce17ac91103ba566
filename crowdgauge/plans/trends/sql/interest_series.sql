WITH series AS (
    SELECT * EXCLUDE (is_partial) FROM interest_over_time
    WHERE remote_work IS NOT NULL AND work_from_home IS NOT NULL
      AND remote_job IS NOT NULL AND hybrid_work IS NOT NULL
)
SELECT geo, week_date, keyword, interest
FROM series UNPIVOT (interest FOR keyword IN (remote_work, work_from_home, remote_job, hybrid_work))
