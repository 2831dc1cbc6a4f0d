-- uses: counter_rate
SELECT job, instance, label_text, tick, spent.value / served.value AS value
FROM counter_rate spent JOIN counter_rate served USING (job, instance, label_text, tick)
WHERE spent.metric = 'http_request_duration_seconds_sum'
  AND served.metric = 'http_request_duration_seconds_count'
