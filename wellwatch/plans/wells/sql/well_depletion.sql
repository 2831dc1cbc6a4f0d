-- uses: usable_wells
WITH days AS (
    SELECT *, unnest(range(
        greatest(365, CASE WHEN daily_decline > 0 THEN base_prod / daily_decline + 3 END)::BIGINT
    )) AS k
    FROM usable_wells
)
SELECT id_well, min(k) FILTER (prod = 0) AS days_to_zero,
       CASE WHEN days_to_zero = 0 THEN 0 WHEN days_to_zero > 0 THEN sum(prod) END AS remaining_volume,
       sum(prod) FILTER (k < 365) AS first_year_volume
FROM (SELECT *, round(greatest(base_prod - k * daily_decline, 0), 2) AS prod FROM days)
GROUP BY id_well
