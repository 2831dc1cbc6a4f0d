-- uses: landed_scrapes
SELECT *, lag(ts) OVER (PARTITION BY job, instance ORDER BY ts) AS previous_ts
FROM (SELECT DISTINCT job, instance, ts, ok, body FROM landed_scrapes)
