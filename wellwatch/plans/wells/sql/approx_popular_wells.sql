SELECT id_well, count(*) AS n_rows, (SELECT count(id_well) FROM forecast_requests) AS total_rows
FROM forecast_requests
WHERE id_well IS NOT NULL
GROUP BY id_well
HAVING 200 * count(*) >= (SELECT count(id_well) FROM forecast_requests)
