-- uses: counter_rate
-- with: landed_samples = punctual_samples
SELECT * FROM counter_rate
