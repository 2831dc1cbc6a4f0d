-- uses: counter_rate, label_sets
SELECT counter_rate.*, handler, status
FROM counter_rate JOIN label_sets USING (label_text)
WHERE metric = 'http_requests_total'
