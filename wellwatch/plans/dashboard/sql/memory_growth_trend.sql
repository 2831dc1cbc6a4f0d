-- uses: stored_samples, label_sets
WITH points AS (
    SELECT *, (epoch_us(ts) - max(epoch_us(ts)) OVER (PARTITION BY job, instance, label_text)) / 36e8 AS x
    FROM stored_samples JOIN label_sets USING (label_text)
    WHERE metric = 'container_memory_usage_bytes' AND short_id IS NOT NULL AND isfinite(value)
)
SELECT job, instance, label_text, short_id, count(*) AS n_samples, max(ts) AS last_ts,
       regr_slope(value, x) AS bytes_per_hour, regr_intercept(value, x - 1) AS projected_bytes
FROM points
GROUP BY ALL
HAVING n_samples >= 20
