-- uses: merge_sample_store
SELECT * FROM merge_sample_store
