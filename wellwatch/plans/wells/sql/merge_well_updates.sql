-- uses: well_catalog_history
SELECT id_well, name, active_from, active_to, base_prod, daily_decline, update_id
FROM well_catalog_history
WHERE valid_to IS NULL
