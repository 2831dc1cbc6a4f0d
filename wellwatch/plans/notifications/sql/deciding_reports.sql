-- uses: landed_reports
WITH seen AS (
    SELECT job, alertname, coalesce(instance, '') AS instance, coalesce(severity, '') AS severity,
           time_bucket(INTERVAL 15 SECOND, ts) + to_seconds(15 * unnest(range(21))) AS tick,
           ts, state, coalesce(description, '') AS description
    FROM landed_reports WHERE state IN ('firing', 'resolved')
)
SELECT * FROM seen
WHERE tick BETWEEN ts AND (SELECT max(ts) FROM landed_reports) AND tick < ts + INTERVAL 5 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY job, alertname, instance, severity, tick
    ORDER BY ts DESC, state = 'resolved' DESC, description DESC
) = 1
