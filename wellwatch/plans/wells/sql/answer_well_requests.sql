-- uses: validate_well_requests, active_wells_by_date
SELECT request_id, status_code, detail, query_date,
       CASE WHEN status_code = 200 THEN coalesce(n, 0) END AS n_wells, first_well, last_well
FROM validate_well_requests
LEFT JOIN (
    SELECT query_date, count(*) AS n, min(id_well) AS first_well, max(id_well) AS last_well
    FROM active_wells_by_date GROUP BY ALL
) USING (query_date)
