-- uses: usable_wells
WITH sound AS (SELECT * FROM usable_wells WHERE active_from <= active_until)
SELECT change_date,
       count(*) FILTER (active_from = change_date) AS n_opened,
       count(*) FILTER (active_to = change_date) AS n_closed,
       count(*) AS n_active
FROM (SELECT DISTINCT unnest([active_from, active_to]) AS change_date FROM sound)
JOIN sound ON change_date BETWEEN active_from AND active_until
GROUP BY ALL
