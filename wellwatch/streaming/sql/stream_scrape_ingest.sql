-- uses: ingest_scrapes
-- with: landed_scrapes = punctual_scrapes
SELECT * FROM ingest_scrapes
