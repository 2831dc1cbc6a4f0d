-- uses: finite_steps, request_rates
WITH falls AS (
    SELECT job, instance, ts, max(previous_ts) AS last_seen
    FROM finite_steps WHERE metric = 'http_requests_total' AND value < previous GROUP BY ALL
), restarts AS (
    SELECT * FROM falls f ANTI JOIN falls e
        ON e.job = f.job AND e.instance = f.instance AND e.ts > f.last_seen AND e.ts < f.ts
), served AS (
    SELECT job, instance, tick, sum(value) AS rate,
           coalesce(sum(value) FILTER (regexp_full_match(status, '5..')), 0) / nullif(rate, 0) AS ratio
    FROM request_rates GROUP BY job, instance, tick
)
SELECT r.job, r.instance, ts AS restarted_at, b.rate AS rate_before, a.rate AS rate_after,
       b.ratio AS error_ratio_before, a.ratio AS error_ratio_after,
       CASE 2 * (round(b.ratio, 9) > 0.05)::INT + (round(a.ratio, 9) > 0.05)::INT
            WHEN 0 THEN 'healthy' WHEN 1 THEN 'regressed' WHEN 2 THEN 'fixed' WHEN 3 THEN 'still_failing'
            ELSE 'unknown' END AS verdict
FROM restarts r
LEFT JOIN served b ON b.job = r.job AND b.instance = r.instance
    AND b.tick = time_bucket(INTERVAL 15 SECOND, last_seen)
LEFT JOIN served a ON a.job = r.job AND a.instance = r.instance
    AND a.tick >= ts + INTERVAL 300 SECOND AND a.tick < ts + INTERVAL 315 SECOND
