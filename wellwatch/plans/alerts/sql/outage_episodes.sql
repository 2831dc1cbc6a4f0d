-- uses: stored_samples, target_health, alert_api_down
WITH health AS (
    SELECT *, count(*) FILTER (value IS DISTINCT FROM 0) OVER in_order AS outage,
           CASE WHEN lead(value) OVER in_order = 1 THEN lead(ts) OVER in_order END AS recovery
    FROM stored_samples WHERE metric = 'up' AND label_text = ''
    WINDOW in_order AS (PARTITION BY job, instance ORDER BY ts)
), fired AS (
    SELECT job, instance, sample_ts AS ts, tick
    FROM alert_api_down JOIN target_health USING (job, instance, tick) WHERE state = 'firing'
)
SELECT job, instance, min(ts) AS started_at, max(ts) AS last_down_at,
       count(DISTINCT ts) AS failed_scrapes, max(recovery) AS recovered_at, min(tick) AS alerted_at
FROM health LEFT JOIN fired USING (job, instance, ts)
WHERE value = 0
GROUP BY job, instance, outage
