-- uses: stored_samples, total_requests, error_ratio, latency_p95, api_status
-- uses: request_rate_by_handler, latency_p95_by_handler, error_rates_by_handler
-- uses: container_cpu, container_memory, network_io, forecast_latency_quantiles
SELECT panel, job, coalesce(instance, '') AS instance, coalesce(label_text, '') AS label_text,
       coalesce(legend, handler, short_id) AS legend, tick, value, band, status_text
FROM (
    SELECT 'total_requests' AS panel, 'Total' AS legend, 'green' AS band, * FROM total_requests
    UNION ALL BY NAME SELECT 'error_ratio' AS panel, 'Error Rate' AS legend, * FROM error_ratio
    UNION ALL BY NAME SELECT 'latency_p95' AS panel, 'P95' AS legend, * FROM latency_p95
    UNION ALL BY NAME SELECT 'api_status' AS panel, 'Status' AS legend, * FROM api_status
    UNION ALL BY NAME SELECT 'request_rate_by_handler' AS panel, * FROM request_rate_by_handler
    UNION ALL BY NAME SELECT 'latency_p95_by_handler' AS panel, * FROM latency_p95_by_handler
    UNION ALL BY NAME SELECT 'error_rates_by_handler' AS panel, * FROM error_rates_by_handler
    UNION ALL BY NAME SELECT 'container_cpu' AS panel, * FROM container_cpu
    UNION ALL BY NAME SELECT 'container_memory' AS panel, * FROM container_memory
    UNION ALL BY NAME SELECT 'network_io' AS panel, * FROM network_io
    UNION ALL BY NAME SELECT 'forecast_latency_quantiles' AS panel, * FROM forecast_latency_quantiles
)
WHERE tick >= (SELECT time_bucket(INTERVAL 15 SECOND, max(ts)) - INTERVAL 1 HOUR FROM stored_samples)
