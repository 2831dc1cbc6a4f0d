-- uses: error_ratio, latency_p95
WITH trials AS (
    SELECT *, 'HighErrorRate' AS alertname, unnest([0.01, 0.05, 0.1])::DOUBLE AS threshold FROM error_ratio
    UNION ALL
    SELECT *, 'HighLatency', unnest([0.5, 1, 2.5]) FROM latency_p95
), numbered AS (
    SELECT *, NOT isnan(value) AND round(value, 9) > threshold AS met,
           epoch(tick) - 15 * row_number() OVER (
               PARTITION BY job, alertname, threshold, met ORDER BY tick
           ) AS run
    FROM trials
), aged AS (
    SELECT *, epoch(tick) - min(epoch(tick)) OVER (PARTITION BY job, alertname, threshold, met, run) AS age
    FROM numbered
)
SELECT job, alertname, threshold, hold_s, count(*) FILTER (met AND age = 0) AS n_runs,
       count(*) FILTER (met AND age = hold_s) AS n_fired,
       count(*) FILTER (met AND age >= hold_s) AS firing_ticks,
       min(tick) FILTER (met AND age >= hold_s) AS first_fired
FROM (SELECT *, unnest([0, 60, 120, 300]) AS hold_s FROM aged)
GROUP BY ALL
