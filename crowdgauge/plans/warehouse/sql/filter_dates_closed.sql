SELECT * FROM activity_logs WHERE log_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-28'
