SELECT DISTINCT dimension, value
FROM activity_logs UNPIVOT INCLUDE NULLS (value FOR dimension IN (action, device, region))
