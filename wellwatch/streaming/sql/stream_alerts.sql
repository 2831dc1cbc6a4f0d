-- uses: evaluate_alert_rules
-- with: landed_samples = punctual_samples
SELECT * EXCLUDE (summary) FROM evaluate_alert_rules
