SELECT * FROM request_log WHERE received_at <= ts + INTERVAL 1 MINUTE
