-- uses: observed_requests, latency_bounds, last_ticks
WITH series AS (
    SELECT job, instance, handler, method, status, min(tick) AS first_tick, last_tick
    FROM observed_requests JOIN last_ticks USING (job, instance) GROUP BY ALL
), ticks AS (
    SELECT * EXCLUDE (first_tick, last_tick),
           unnest(generate_series(first_tick, last_tick, INTERVAL 15 SECOND)) AS tick
    FROM series
), by_bound AS (
    SELECT job, instance, handler, method, status, tick, bound,
           (sum(count(duration_s)) OVER so_far)::BIGINT AS requests,
           sum(sum(duration_s)) OVER so_far AS duration_sum,
           (sum(count(*) FILTER (duration_s <= bound)) OVER so_far)::BIGINT AS n
    FROM (SELECT *, unnest((SELECT list(bound) FROM latency_bounds)) AS bound FROM ticks)
    LEFT JOIN observed_requests USING (job, instance, handler, method, status, tick)
    GROUP BY job, instance, handler, method, status, tick, bound
    WINDOW so_far AS (PARTITION BY job, instance, handler, method, status, bound ORDER BY tick)
)
SELECT job, instance, handler, method, status, tick, requests, max(duration_sum) AS duration_sum,
       list(n ORDER BY bound) AS buckets
FROM by_bound
GROUP BY ALL
