-- uses: finite_steps
SELECT job, instance, ts, count(*) AS n_series, count(DISTINCT metric) AS n_metrics,
       max(previous_ts) AS previous_ts
FROM finite_steps
WHERE is_counter AND value < previous
GROUP BY ALL
