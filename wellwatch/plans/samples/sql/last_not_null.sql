-- uses: stored_samples
SELECT metric, job, instance, label_text, max(ts) FILTER (NOT isnan(value)) AS ts,
       arg_max(value, ts) FILTER (NOT isnan(value)) AS value, arg_max(value IS NULL, ts) AS ended
FROM stored_samples
GROUP BY ALL
HAVING bool_or(NOT isnan(value))
