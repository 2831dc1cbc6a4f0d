-- uses: route_notifications
-- with: landed_reports = punctual_reports
SELECT * FROM route_notifications
