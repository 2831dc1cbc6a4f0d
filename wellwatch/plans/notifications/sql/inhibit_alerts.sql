-- uses: firing_alerts
SELECT job, alertname, instance, tick,
       bool_or(severity = 'critical') OVER (PARTITION BY job, alertname, tick) AS muted,
       bool_or(severity = 'critical') OVER (PARTITION BY job, tick) AS muted_by_any
FROM firing_alerts
QUALIFY severity = 'warning'
