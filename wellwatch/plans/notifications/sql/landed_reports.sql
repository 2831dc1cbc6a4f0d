SELECT * FROM alert_updates
