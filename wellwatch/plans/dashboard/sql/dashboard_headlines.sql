-- uses: last_hour_of_panels
SELECT panel, job, instance, tick, value, band, status_text
FROM last_hour_of_panels
WHERE panel IN ('total_requests', 'error_ratio', 'latency_p95', 'api_status') AND NOT isnan(value)
QUALIFY tick = max(tick) OVER (PARTITION BY panel, job, instance)
