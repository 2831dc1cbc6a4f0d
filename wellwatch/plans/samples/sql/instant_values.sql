-- uses: sample_ticks
SELECT metric, job, instance, label_text, tick, max(ts) AS sample_ts, arg_max_null(value, ts) AS value
FROM sample_ticks
GROUP BY ALL
HAVING arg_max_null(value, ts) IS NOT NULL
