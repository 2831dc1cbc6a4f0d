-- uses: well_records
SELECT id_well, update_id, ts AS valid_from,
       lead(ts) OVER (PARTITION BY id_well ORDER BY ts NULLS FIRST, update_id) AS valid_to,
       name, active_from, active_to, base_prod, daily_decline
FROM well_records
WHERE op = 'delete' OR (op = 'upsert' AND reject_reason IS NULL)
QUALIFY op = 'upsert' AND (valid_from = valid_to) IS NOT TRUE
