SELECT * FROM interest_by_region WHERE COLUMNS(*) IS NOT NULL
