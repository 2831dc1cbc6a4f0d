-- uses: valid_dates
SELECT DISTINCT request_id,
       CASE WHEN authorized IS NOT TRUE THEN 403
            WHEN date_query IS NULL THEN 422
            WHEN day IS NULL THEN 400
            ELSE 200 END AS status_code,
       CASE status_code WHEN 403 THEN 'No se pudo validar la API Key'
                        WHEN 422 THEN 'date_query'
                        WHEN 400 THEN 'Formato de fecha inválido en date_query. Use YYYY-MM-DD'
       END AS detail,
       CASE WHEN status_code = 200 THEN day END AS query_date
FROM well_requests LEFT JOIN valid_dates ON text = date_query
