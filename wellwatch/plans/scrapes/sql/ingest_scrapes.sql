-- uses: distinct_scrapes, parse_scrape_lines, target_up
WITH given AS (
    SELECT metric, job, instance, label_text, ts, arg_min(value, line_no) AS value
    FROM parse_scrape_lines WHERE metric <> 'up' GROUP BY ALL
), vanished AS (
    SELECT metric, job, instance, label_text, scrape.ts
    FROM given JOIN distinct_scrapes scrape USING (job, instance) WHERE given.ts = previous_ts
    EXCEPT SELECT * EXCLUDE (value) FROM given
)
SELECT * FROM given UNION ALL SELECT *, NULL FROM vanished UNION ALL SELECT * FROM target_up
