-- uses: observed_requests
SELECT job, time_bucket(INTERVAL 1 MINUTE, ts) AS minute_start, count(*) AS n_requests,
       count(*) FILTER (status = '5xx') AS n_errors
FROM observed_requests
GROUP BY ALL
