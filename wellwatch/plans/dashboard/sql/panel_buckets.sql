-- Bucket rates by deployment and endpoint, and with a null endpoint by deployment alone.
-- uses: bucket_rates
SELECT {job: job, handler: unnest([handler, NULL]), tick: tick} AS histogram, bound, value
FROM bucket_rates
