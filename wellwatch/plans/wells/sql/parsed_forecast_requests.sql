-- uses: valid_dates
SELECT DISTINCT forecast_requests.*, starts.day AS first_day, ends.day AS last_day
FROM forecast_requests
LEFT JOIN valid_dates starts ON starts.text = date_start
LEFT JOIN valid_dates ends ON ends.text = date_end
