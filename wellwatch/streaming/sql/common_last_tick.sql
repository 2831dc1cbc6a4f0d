-- uses: observed_requests
SELECT job, instance, max(max(tick)) OVER () AS last_tick FROM observed_requests GROUP BY job, instance
