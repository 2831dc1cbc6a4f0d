-- uses: merge_well_readings
WITH days AS (
    SELECT *, prod_date - min(prod_date) OVER (PARTITION BY id_well) AS t
    FROM merge_well_readings WHERE quality = 'producing'
), lines AS (
    SELECT id_well, min(prod_date) AS first_date, count(*) AS n_days,
           regr_intercept(prod, t) AS base_prod, -regr_slope(prod, t) AS daily_decline
    FROM days GROUP BY ALL HAVING n_days >= 3
)
SELECT lines.*, sqrt(avg((prod - base_prod + t * daily_decline) ** 2)) AS rmse
FROM lines JOIN days USING (id_well)
GROUP BY ALL
