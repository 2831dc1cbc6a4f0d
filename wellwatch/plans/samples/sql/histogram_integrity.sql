-- uses: stored_samples, label_sets
WITH buckets AS (
    SELECT job, instance, without_le AS label_text, ts, bound, sum(value) AS n
    FROM stored_samples JOIN label_sets USING (label_text)
    WHERE metric = 'http_request_duration_seconds_bucket' AND isfinite(value) AND bound IS NOT NULL
    GROUP BY job, instance, without_le, ts, bound
), snapshots AS (
    SELECT job, instance, label_text, ts, list(n ORDER BY bound) AS counts,
           max(n) FILTER (bound = 'inf'::DOUBLE) AS total
    FROM buckets GROUP BY ALL
), declared AS (
    SELECT * FROM stored_samples WHERE metric = 'http_request_duration_seconds_count' AND isfinite(value)
)
SELECT job, instance, label_text, ts, len(counts)::INT AS n_bounds, total IS NULL AS no_inf,
       counts <> list_sort(counts) AS decreasing, value IS NULL AS no_count,
       (total <> value) IS TRUE AS count_mismatch
FROM snapshots LEFT JOIN declared USING (job, instance, label_text, ts)
WHERE no_inf OR decreasing OR no_count OR count_mismatch
