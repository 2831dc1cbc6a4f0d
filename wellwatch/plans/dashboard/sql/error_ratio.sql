-- uses: request_rates
SELECT *, CASE WHEN isnan(value) THEN NULL WHEN round(value, 9) >= 0.05 THEN 'red' ELSE 'green' END AS band
FROM (
    SELECT job, tick, sum(value) FILTER (regexp_full_match(status, '5..')) / sum(value) AS value
    FROM request_rates GROUP BY ALL
)
WHERE value IS NOT NULL
