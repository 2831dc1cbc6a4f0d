SELECT * FROM metric_samples WHERE received_at <= ts + INTERVAL 1 MINUTE
