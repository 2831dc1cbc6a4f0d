-- uses: parsed_forecast_requests, well_catalog_history
WITH days AS (
    SELECT *, unnest(range(last_day - first_day + 1)) AS day_index
    FROM parsed_forecast_requests JOIN well_catalog_history USING (id_well)
    WHERE authorized AND (valid_from <= ts) IS NOT FALSE AND (ts < valid_to) IS NOT FALSE
)
SELECT request_id, id_well, update_id, count(*)::INT AS n_days, sum(prod) AS total_prod,
       arg_max(prod, day_index) AS last_prod
FROM (SELECT *, round(greatest(base_prod - day_index * daily_decline, 0), 2) AS prod FROM days)
GROUP BY ALL
