-- uses: route_notifications
-- with: stored_samples = ingest_scrapes
-- with: firing_alerts = rule_alerts_firing
-- with: routing_times = landed_scrapes
SELECT * FROM route_notifications
