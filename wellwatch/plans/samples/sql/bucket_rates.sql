-- uses: counter_rate, label_sets
SELECT counter_rate.*, handler, bound, without_le
FROM counter_rate JOIN label_sets USING (label_text)
WHERE metric = 'http_request_duration_seconds_bucket' AND bound IS NOT NULL
