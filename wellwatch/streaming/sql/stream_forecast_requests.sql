-- uses: answer_forecast_requests
SELECT * FROM answer_forecast_requests
