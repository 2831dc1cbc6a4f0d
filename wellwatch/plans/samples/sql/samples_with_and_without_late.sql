-- All stored samples, and under the metric prefix `old:` those that landed in time.
-- uses: merge_sample_store
SELECT * FROM merge_sample_store
UNION ALL
SELECT * REPLACE ('old:' || metric AS metric) FROM merge_sample_store
WHERE received_at <= ts + INTERVAL 1 MINUTE
