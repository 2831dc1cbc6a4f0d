-- uses: usable_wells
WITH well_days AS (
    SELECT DATE '2026-03-15' + k::INT AS prod_date, id_well,
           round(greatest(base_prod - k * daily_decline, 0), 2) AS prod
    FROM range(DATE '2036-03-15' - DATE '2026-03-15') days(k)
    LEFT JOIN usable_wells ON DATE '2026-03-15' + k::INT BETWEEN active_from AND active_until
)
SELECT prod_date, count(id_well) AS active_wells, count(*) FILTER (prod > 0) AS producing_wells,
       sum(prod) AS total_prod
FROM well_days
GROUP BY ALL
