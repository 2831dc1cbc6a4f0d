-- uses: validate_well_requests, usable_wells
SELECT query_date, id_well, name, n_requests
FROM (SELECT query_date, count(*) AS n_requests FROM validate_well_requests GROUP BY ALL)
JOIN usable_wells ON query_date BETWEEN active_from AND active_until
