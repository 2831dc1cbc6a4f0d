-- uses: validate_well_requests, validate_forecast_requests
WITH outcomes AS (
    SELECT 'wells' AS endpoint, request_id, ts, status_code
    FROM validate_well_requests JOIN well_requests USING (request_id)
    UNION
    SELECT 'forecast', request_id, ts, status_code
    FROM validate_forecast_requests JOIN forecast_requests USING (request_id)
), counts AS (
    SELECT make_timestamp(epoch_us(ts))::DATE AS request_date, endpoint, status_code,
           count(*) AS n_requests
    FROM outcomes GROUP BY ALL
)
SELECT *, n_requests / sum(n_requests) OVER (PARTITION BY request_date, endpoint) AS share
FROM counts
