-- uses: landed_requests
SELECT DISTINCT request_id, ts,
       time_bucket(INTERVAL 15 SECOND, ts - INTERVAL 1 MICROSECOND) + INTERVAL 15 SECOND AS tick,
       job, instance, coalesce(handler, 'none') AS handler, method,
       left(status_code::VARCHAR, 1) || 'xx' AS status, duration_s
FROM landed_requests
WHERE contains(handler, '/metrics') IS NOT TRUE
  AND status_code BETWEEN 100 AND 599
  AND isfinite(duration_s) AND duration_s >= 0
