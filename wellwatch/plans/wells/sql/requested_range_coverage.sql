-- uses: daily_forecast, validate_forecast_requests
WITH covered AS (
    SELECT *, prod_date - (row_number() OVER (PARTITION BY id_well ORDER BY prod_date))::INT AS stretch
    FROM (SELECT DISTINCT id_well, prod_date FROM daily_forecast)
)
SELECT id_well, min(prod_date) AS range_start, max(prod_date) AS range_end,
       count(DISTINCT request_id) AS n_requests,
       count(DISTINCT (start_date, end_date)) AS n_distinct_ranges,
       count(*) AS requested_days
FROM daily_forecast
JOIN covered USING (id_well, prod_date)
JOIN validate_forecast_requests USING (request_id, id_well)
GROUP BY id_well, stretch
