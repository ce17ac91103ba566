SELECT geo, geo_name, remote_work, work_from_home, remote_job, hybrid_work FROM interest_by_region
