-- uses: validate_forecast_requests, daily_forecast
SELECT request_id, id_well, status_code, detail, data
FROM validate_forecast_requests
LEFT JOIN (
    SELECT request_id, list({date: prod_date::VARCHAR, prod: prod} ORDER BY prod_date) AS data
    FROM daily_forecast GROUP BY ALL
) USING (request_id)
