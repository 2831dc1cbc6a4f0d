-- uses: target_health
WITH seen AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, tick) AS hour_start,
           avg(value) OVER (PARTITION BY job, tick) AS share_up
    FROM target_health WHERE value IN (0, 1)
)
SELECT job, hour_start, count(DISTINCT instance) AS n_instances, count(DISTINCT tick) AS seen_ticks,
       count(DISTINCT tick) FILTER (share_up NOT IN (0, 1)) AS degraded_ticks,
       count(DISTINCT tick) FILTER (share_up = 0) AS outage_ticks,
       avg(value) AS instance_availability, 1 - outage_ticks / seen_ticks AS service_availability
FROM seen
GROUP BY job, hour_start
