-- uses: well_records
SELECT * EXCLUDE (update_id, ts, op) FROM well_records WHERE update_id IS NULL
