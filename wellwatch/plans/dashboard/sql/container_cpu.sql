-- uses: counter_rate, label_sets
SELECT job, instance, label_text, tick, short_id, value
FROM counter_rate JOIN label_sets USING (label_text)
WHERE metric = 'container_cpu_usage_seconds_total' AND short_id IS NOT NULL
