-- uses: firing_alerts, routing_times
WITH fires_now AS (
    SELECT job, alertname, instance, severity, tick FROM firing_alerts
), stopped AS (
    SELECT * REPLACE (tick + INTERVAL 15 SECOND AS tick) FROM fires_now EXCEPT SELECT * FROM fires_now
)
SELECT job, alertname, tick, CASE WHEN bool_or(fires) THEN 'firing' ELSE 'resolved' END AS status,
       count(*) FILTER (fires) AS n_firing, count(*) FILTER (NOT fires) AS n_resolved,
       coalesce(list_sort(list(DISTINCT instance) FILTER (fires AND instance <> '')), []) AS instances
FROM (SELECT *, true AS fires FROM fires_now UNION ALL SELECT *, false FROM stopped)
WHERE tick <= (SELECT max(ts) FROM routing_times)
GROUP BY ALL
