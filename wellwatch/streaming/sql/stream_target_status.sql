-- uses: distinct_scrapes
SELECT job, instance, CASE WHEN arg_max(ok, ts) THEN 'UP' ELSE 'DOWN' END AS health, max(ts) AS last_ts,
       max(ts) FILTER (ok) AS last_ok_ts, count(*) AS n_scrapes, count(*) FILTER (NOT ok) AS n_failed
FROM distinct_scrapes
GROUP BY ALL
