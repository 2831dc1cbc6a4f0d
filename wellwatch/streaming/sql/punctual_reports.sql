SELECT * FROM alert_updates WHERE received_at <= ts + INTERVAL 1 MINUTE
