-- uses: container_cpu, container_memory
WITH sums AS (
    SELECT job, instance, short_id, is_cpu, tick, sum(value) AS used
    FROM (SELECT true AS is_cpu, * FROM container_cpu UNION ALL SELECT false, * FROM container_memory)
    WHERE isfinite(value) GROUP BY ALL
), ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY job, instance, short_id, is_cpu ORDER BY used)
              >= 95 * count(*) OVER (PARTITION BY job, instance, short_id, is_cpu) AS high
    FROM sums
)
SELECT job, instance, short_id, min(tick) AS first_tick, max(tick) AS last_tick,
       avg(used) FILTER (is_cpu) AS cpu_mean,
       min(used) FILTER (is_cpu AND high) AS cpu_p95,
       max(used) FILTER (is_cpu) AS cpu_max,
       avg(used) FILTER (NOT is_cpu) AS memory_mean,
       min(used) FILTER (NOT is_cpu AND high) AS memory_p95,
       max(used) FILTER (NOT is_cpu) AS memory_max
FROM ranked
GROUP BY ALL
