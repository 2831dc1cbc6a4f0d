-- uses: distinct_scrapes
SELECT 'up' AS metric, job, instance, '' AS label_text, ts, ok::DOUBLE AS value FROM distinct_scrapes
