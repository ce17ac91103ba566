SELECT * FROM activity_logs WHERE action = 'play'
