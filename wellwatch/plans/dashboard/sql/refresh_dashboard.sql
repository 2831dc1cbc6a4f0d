-- uses: last_hour_of_panels
SELECT * EXCLUDE (band, status_text) FROM last_hour_of_panels
