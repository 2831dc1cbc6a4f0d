-- uses: requests_per_minute
SELECT *,
       sum(n_errors) OVER recent / sum(n_requests) OVER recent / 0.05 AS burn_5m,
       sum(n_errors) OVER hourly / sum(n_requests) OVER hourly / 0.05 AS burn_1h,
       sum(n_errors) OVER so_far / sum(n_requests) OVER so_far / 0.05 AS burn_total
FROM requests_per_minute
WINDOW so_far AS (PARTITION BY job ORDER BY minute_start),
       recent AS (PARTITION BY job ORDER BY minute_start RANGE INTERVAL 4 MINUTE PRECEDING),
       hourly AS (PARTITION BY job ORDER BY minute_start RANGE INTERVAL 59 MINUTE PRECEDING)
