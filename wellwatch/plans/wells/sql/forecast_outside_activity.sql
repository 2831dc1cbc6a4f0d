-- uses: daily_forecast, usable_wells
SELECT request_id, id_well, count(*)::INT AS n_days,
       (count(*) FILTER (inactive))::INT AS inactive_days,
       min(prod_date) FILTER (inactive) AS first_inactive,
       sum(prod) FILTER (inactive) AS inactive_prod
FROM (
    SELECT *, prod_date NOT BETWEEN active_from AND active_until AS inactive
    FROM daily_forecast JOIN usable_wells USING (id_well)
)
GROUP BY ALL
HAVING inactive_days > 0
