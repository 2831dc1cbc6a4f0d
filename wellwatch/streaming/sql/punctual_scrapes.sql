SELECT * FROM scrapes WHERE received_at <= ts + INTERVAL 1 MINUTE
