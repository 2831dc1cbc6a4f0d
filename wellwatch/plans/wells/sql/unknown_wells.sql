-- uses: usable_wells
SELECT id_well, count(DISTINCT request_id) AS n_requests, min(ts) AS first_ts, max(ts) AS last_ts,
       id_well IN (SELECT id_well FROM wells) AS quarantined
FROM forecast_requests ANTI JOIN usable_wells USING (id_well)
WHERE id_well IS NOT NULL
GROUP BY id_well
