-- uses: target_health, stored_samples
SELECT job, instance, later AS tick, max(flag) AS was_down, sum(flag)::INT AS down_ticks,
       count(*)::INT AS seen_ticks
FROM (
    SELECT *, (value = 0)::INT AS flag, tick + to_seconds(15 * unnest(range(121))) AS later
    FROM target_health
)
WHERE later <= (SELECT max(ts) FROM stored_samples)
GROUP BY ALL
