SELECT * FROM interest_by_region
WHERE (remote_work = 0 AND work_from_home = 0 AND remote_job = 0 AND hybrid_work = 0) IS NOT TRUE
