-- uses: deciding_reports
SELECT job, alertname, instance, severity, tick, ts AS updated_at, description
FROM deciding_reports
WHERE state = 'firing'
