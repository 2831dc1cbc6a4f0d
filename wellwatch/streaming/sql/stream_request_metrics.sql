-- uses: instrument_request_log
-- with: landed_requests = punctual_requests
SELECT * FROM instrument_request_log
