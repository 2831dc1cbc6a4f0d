-- uses: scrapes_to_notifications
-- with: landed_scrapes = punctual_scrapes
SELECT * FROM scrapes_to_notifications
