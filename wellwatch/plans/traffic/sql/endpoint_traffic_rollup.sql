-- uses: observed_requests
SELECT CASE grouping(job, handler, hour_start)
            WHEN 0 THEN 'hour' WHEN 1 THEN 'handler' WHEN 3 THEN 'job' ELSE 'all' END AS grain,
       job, handler, hour_start, count(*) AS n_requests,
       count(*) FILTER (status = '4xx') AS n_4xx, count(*) FILTER (status = '5xx') AS n_5xx,
       count(DISTINCT (job, instance)) AS n_targets, n_5xx / n_requests AS error_share,
       avg(duration_s) AS mean_s, max(duration_s) AS max_s
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start FROM observed_requests)
GROUP BY ROLLUP (job, handler, hour_start)
HAVING n_requests > 0
