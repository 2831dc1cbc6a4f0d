-- uses: merge_well_readings
WITH producing AS (SELECT * FROM merge_well_readings WHERE quality = 'producing')
SELECT idle.id_well, min(idle.prod_date) AS first_date, max(idle.prod_date) AS last_date,
       (last_date - first_date + 1)::INT AS n_days, later.prod_date AS resumed_on,
       n_days * min(least(earlier.prod, later.prod)) AS deferred_prod
FROM merge_well_readings idle
ASOF LEFT JOIN producing earlier ON earlier.id_well = idle.id_well AND earlier.prod_date < idle.prod_date
ASOF LEFT JOIN producing later ON later.id_well = idle.id_well AND later.prod_date > idle.prod_date
WHERE idle.quality = 'shut_in'
GROUP BY idle.id_well, later.prod_date
