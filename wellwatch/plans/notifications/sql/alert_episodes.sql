-- uses: firing_alerts, deciding_reports, routing_times
WITH numbered AS (
    SELECT *, epoch(tick) - 15 * row_number() OVER (
        PARTITION BY job, alertname, instance, severity ORDER BY tick
    ) AS run
    FROM firing_alerts
), runs AS (
    SELECT job, alertname, instance, severity, min(tick) AS first_tick, max(tick) AS last_tick,
           15 * count(*) AS duration_s, max(tick) + INTERVAL 15 SECOND AS tick
    FROM numbered GROUP BY job, alertname, instance, severity, run
)
SELECT runs.* EXCLUDE (tick),
       CASE WHEN tick > (SELECT max(ts) FROM routing_times) THEN 'open'
            ELSE coalesce(state, 'expired') END AS ending
FROM runs LEFT JOIN deciding_reports USING (job, alertname, instance, severity, tick)
