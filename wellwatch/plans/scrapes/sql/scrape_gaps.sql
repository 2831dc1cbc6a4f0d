-- uses: distinct_scrapes
SELECT job, instance, previous_ts AS gap_start, ts AS gap_end,
       (epoch_us(ts) - epoch_us(previous_ts) + 7500000) // 15000000 - 1 AS missed,
       ts > previous_ts + INTERVAL 5 MINUTE AS blind
FROM distinct_scrapes
WHERE ts > previous_ts + INTERVAL 22500 MILLISECOND
