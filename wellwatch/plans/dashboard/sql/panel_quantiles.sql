-- uses: bucket_quantiles
-- with: histogram_buckets = panel_buckets
SELECT * FROM bucket_quantiles
