-- uses: stored_samples
SELECT *, regexp_matches(metric, '_(total|bucket|sum|count)$') AS is_counter,
       lag(ts) OVER series AS previous_ts, lag(value) OVER series AS previous
FROM stored_samples
WHERE isfinite(value)
WINDOW series AS (PARTITION BY metric, job, instance, label_text ORDER BY ts)
