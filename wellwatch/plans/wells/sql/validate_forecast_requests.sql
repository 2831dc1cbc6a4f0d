-- uses: parsed_forecast_requests, usable_wells
WITH checked AS (
    SELECT request_id, id_well, first_day, last_day,
           CASE WHEN authorized IS NOT TRUE THEN (403, 'No se pudo validar la API Key')
                WHEN id_well IS NULL THEN (422, 'id_well')
                WHEN date_start IS NULL THEN (422, 'date_start')
                WHEN date_end IS NULL THEN (422, 'date_end')
                WHEN base_prod IS NULL THEN (404, 'No existe el pozo ' || id_well)
                WHEN first_day IS NULL
                    THEN (400, 'Formato de fecha inválido en date_start. Use YYYY-MM-DD')
                WHEN last_day IS NULL
                    THEN (400, 'Formato de fecha inválido en date_end. Use YYYY-MM-DD')
                WHEN first_day > last_day
                    THEN (400, 'La fecha de inicio no puede ser posterior a la fecha de fin')
                ELSE (200, NULL) END AS outcome
    FROM parsed_forecast_requests LEFT JOIN usable_wells USING (id_well)
)
SELECT request_id, id_well, outcome[1] AS status_code, outcome[2] AS detail,
       CASE WHEN status_code = 200 THEN first_day END AS start_date,
       CASE WHEN status_code = 200 THEN last_day END AS end_date
FROM checked
