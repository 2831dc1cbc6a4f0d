-- uses: evaluate_alert_rules
SELECT * EXCLUDE (summary) FROM evaluate_alert_rules WHERE alertname = 'APIDown'
