-- uses: target_health
SELECT job, instance, tick, value, CASE value WHEN 0 THEN 'DOWN' WHEN 1 THEN 'UP' END AS status_text,
       CASE WHEN isnan(value) THEN NULL WHEN value >= 1 THEN 'green' ELSE 'red' END AS band
FROM target_health
