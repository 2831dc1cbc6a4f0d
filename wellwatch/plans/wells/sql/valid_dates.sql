-- Every valid date text of any table, with the day that it names.
WITH texts AS (
    SELECT unnest([active_from, active_to]) AS text FROM wells
    UNION SELECT unnest([active_from, active_to]) FROM well_updates
    UNION SELECT unnest([date_start, date_end]) FROM forecast_requests
    UNION SELECT date_query FROM well_requests
)
SELECT text, try_strptime(replace(text, ' ', ''), '%Y-%m-%d')::DATE AS day
FROM texts
WHERE regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-([0-9]{1,2}| [0-9])')
  AND text NOT LIKE '0000%'
  AND day IS NOT NULL
