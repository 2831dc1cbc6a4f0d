-- uses: load_well_catalog
SELECT *, coalesce(active_to, DATE '9999-12-31') AS active_until
FROM load_well_catalog
WHERE reject_reason IS NULL
