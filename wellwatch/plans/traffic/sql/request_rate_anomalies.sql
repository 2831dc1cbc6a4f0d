-- uses: requests_per_minute
WITH spine AS (
    SELECT job, unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE)) AS at_minute
    FROM requests_per_minute GROUP BY job
), counted AS (
    SELECT spine.job, at_minute AS minute_start, coalesce(n_requests, 0) AS n_requests
    FROM spine LEFT JOIN requests_per_minute busy ON busy.job = spine.job AND minute_start = at_minute
), based AS (
    SELECT *, median(n_requests) OVER (PARTITION BY job) AS baseline FROM counted
)
SELECT *, greatest(1.4826 * median(abs(n_requests - baseline)) OVER (PARTITION BY job), 1) AS spread,
       (n_requests - baseline) / spread AS score,
       CASE WHEN score > 3 THEN 'burst' WHEN score < -3 THEN 'drop' ELSE 'normal' END AS verdict
FROM based
