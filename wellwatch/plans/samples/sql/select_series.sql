-- uses: stored_samples, label_sets
SELECT CASE WHEN metric = 'http_requests_total' AND handler = '/api/v1/forecast'
                 AND regexp_full_match(status, '5..') THEN 'forecast_errors'
            WHEN metric = 'container_memory_usage_bytes' AND short_id IS NOT NULL THEN 'containers'
            WHEN metric = 'container_network_receive_bytes_total' AND labels['id'] = '/'
                 AND NOT regexp_full_match(coalesce(labels['interface'], ''), 'lo|.*dummy.*')
                THEN 'host_links'
            WHEN metric = 'container_cpu_usage_seconds_total' AND labels['name'] IS NULL THEN 'unnamed'
       END AS selector,
       metric, job, instance, label_text, ts, value
FROM stored_samples JOIN label_sets USING (label_text)
WHERE value IS NOT NULL AND selector IS NOT NULL
