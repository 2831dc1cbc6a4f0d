-- uses: observed_requests, bucket_quantiles
-- with: histogram_buckets = plain_count_buckets
WITH ranked AS (
    SELECT job, handler, duration_s, count(*) OVER (PARTITION BY job, handler) AS n_requests,
           count(*) OVER (PARTITION BY job, handler ORDER BY duration_s) AS not_slower
    FROM observed_requests
)
SELECT job, handler, pct, n_requests, min(duration_s) AS exact_s, value AS bucket_s
FROM bucket_quantiles JOIN ranked USING (job, handler)
WHERE 100 * not_slower >= pct * n_requests
GROUP BY ALL
