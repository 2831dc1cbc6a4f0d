-- uses: observed_requests
SELECT job, handler, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
       (row_number() OVER (
           PARTITION BY job, handler, hour_start ORDER BY duration_s DESC, request_id
       ))::INT AS place,
       request_id, instance, ts, status, duration_s
FROM observed_requests
QUALIFY place <= 10
