-- uses: instant_values, label_sets
SELECT job, instance, label_text, tick, short_id, value
FROM instant_values JOIN label_sets USING (label_text)
WHERE metric = 'container_memory_usage_bytes' AND short_id IS NOT NULL
