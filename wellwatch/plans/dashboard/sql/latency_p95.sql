-- uses: panel_quantiles
SELECT job, tick, value,
       CASE WHEN isnan(value) THEN NULL
            WHEN round(value, 9) >= 1 THEN 'red'
            WHEN round(value, 9) >= 0.5 THEN 'yellow'
            ELSE 'green' END AS band
FROM panel_quantiles
WHERE pct = 95 AND handler IS NULL
