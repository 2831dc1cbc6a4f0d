-- uses: instrument_request_log, latency_bounds
WITH totals AS (
    SELECT *, tick AS ts, tick AS received_at,
           MAP {'handler': handler, 'method': method, 'status': status} AS labels
    FROM instrument_request_log
)
SELECT unnest([
           'http_requests_total',
           'http_request_duration_seconds_count',
           'http_request_duration_seconds_sum'
       ]) AS metric,
       job, instance, labels, ts, received_at, unnest([requests, requests, duration_sum]) AS value
FROM totals
UNION ALL
SELECT 'http_request_duration_seconds_bucket', job, instance,
       map_concat(labels, MAP {'le': unnest((SELECT list(le ORDER BY bound) FROM latency_bounds))}),
       ts, received_at, unnest(buckets)
FROM totals
