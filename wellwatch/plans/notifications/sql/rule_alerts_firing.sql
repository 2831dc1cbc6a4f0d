-- uses: evaluate_alert_rules
SELECT * FROM evaluate_alert_rules WHERE state = 'firing'
