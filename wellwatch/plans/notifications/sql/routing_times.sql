-- The rows whose greatest `ts` ends ticks and examinations.
-- uses: landed_reports
SELECT ts FROM landed_reports
