-- uses: observed_requests
SELECT job, instance, max(tick) AS last_tick FROM observed_requests GROUP BY job, instance
