-- uses: finite_steps
SELECT metric, job, instance, label_text, time_bucket(INTERVAL 5 MINUTE, ts) AS period_start,
       count(*) AS n_samples, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, arg_max(value, ts) AS end_value,
       sum(CASE WHEN previous IS NULL THEN 0 WHEN value < previous THEN value ELSE value - previous END)
           FILTER (is_counter) AS increase
FROM finite_steps
GROUP BY ALL
