-- uses: daily_forecast, merge_well_readings
SELECT id_well,
       CASE WHEN day_index < 7 THEN 'week' WHEN day_index < 30 THEN 'month' ELSE 'longer' END AS horizon,
       count(*) AS n_points, sum(f.prod) AS forecast_total, sum(r.prod) AS actual_total,
       avg(abs(f.prod - r.prod)) AS mae, sqrt(avg((f.prod - r.prod) ** 2)) AS rmse
FROM daily_forecast f JOIN merge_well_readings r USING (id_well, prod_date)
WHERE quality IN ('producing', 'shut_in')
GROUP BY ALL
