-- uses: validate_forecast_requests, usable_wells
SELECT request_id, id_well, start_date + day_index AS prod_date, day_index,
       round(greatest(base_prod - day_index * daily_decline, 0), 2) AS prod
FROM (
    SELECT *, unnest(range(end_date - start_date + 1))::INT AS day_index
    FROM validate_forecast_requests WHERE status_code = 200
)
JOIN usable_wells USING (id_well)
