SELECT * EXCLUDE (is_partial) FROM interest_over_time
