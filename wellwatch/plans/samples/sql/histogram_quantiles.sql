-- uses: bucket_quantiles
SELECT job, instance, label_text, tick, max(value) FILTER (pct = 50) AS p50,
       max(value) FILTER (pct = 95) AS p95, max(value) FILTER (pct = 99) AS p99
FROM bucket_quantiles
GROUP BY ALL
