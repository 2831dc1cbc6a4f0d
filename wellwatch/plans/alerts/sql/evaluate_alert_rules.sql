-- uses: alert_conditions, stored_samples
WITH numbered AS (
    SELECT *, epoch(tick) - 15 * row_number() OVER (
        PARTITION BY job, alertname, instance ORDER BY tick
    ) AS run
    FROM alert_conditions
), held AS (
    SELECT *, min(tick) OVER one_run AS active_at, tick = max(tick) OVER one_run AS is_last,
           CASE WHEN tick >= active_at + to_seconds(hold_s) THEN 'firing' ELSE 'pending' END AS state
    FROM numbered WINDOW one_run AS (PARTITION BY job, alertname, instance, run)
)
SELECT job, alertname, instance, tick, severity, state, active_at, value, description, summary
FROM held
UNION ALL
SELECT job, alertname, instance, tick + INTERVAL 15 SECOND, severity, 'resolved', active_at, NULL,
       description, summary
FROM held
WHERE is_last AND state = 'firing' AND tick + INTERVAL 15 SECOND <= (SELECT max(ts) FROM stored_samples)
