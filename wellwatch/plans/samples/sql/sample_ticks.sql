-- Each sample with every tick that it precedes by at most five minutes.
-- uses: stored_samples
SELECT *
FROM (
    SELECT *, time_bucket(INTERVAL 15 SECOND, ts) + to_seconds(15 * unnest(range(21))) AS tick
    FROM stored_samples
)
WHERE tick BETWEEN ts AND (SELECT max(ts) FROM stored_samples)
