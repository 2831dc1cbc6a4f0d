-- uses: evaluate_alert_rules
-- with: landed_samples = request_samples
SELECT * EXCLUDE (summary) FROM evaluate_alert_rules
