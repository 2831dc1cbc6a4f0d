-- uses: throttle_notifications, firing_alerts
WITH members AS (
    SELECT job, alertname, sent.tick, n_firing, instance, severity, max(alert.tick) = sent.tick AS fires,
           arg_max(description, alert.tick) AS description
    FROM throttle_notifications sent JOIN firing_alerts alert USING (job, alertname)
    WHERE alert.tick BETWEEN greatest(opened_at, sent.tick - INTERVAL 5 MINUTE) AND sent.tick
    GROUP BY job, alertname, sent.tick, n_firing, instance, severity
), unmuted AS (
    SELECT *, CASE WHEN n_firing > 0 THEN 'firing' ELSE 'resolved' END AS status FROM members
    QUALIFY severity <> 'warning'
        OR NOT bool_or(fires AND severity = 'critical') OVER (PARTITION BY job, alertname, tick)
)
SELECT job, alertname, tick, status, n_firing, count(*) FILTER (NOT fires) AS n_resolved,
       'slack-default' AS receiver, '[' || upper(status) || '] ' || alertname AS title,
       string_agg(description, '' ORDER BY instance, severity) AS text
FROM unmuted
GROUP BY ALL
