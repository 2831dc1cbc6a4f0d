-- uses: merge_sample_store
SELECT job, allowed_delay_s, count(*) AS n_samples, count(*) FILTER (is_late) AS n_late,
       count(DISTINCT instance) FILTER (is_late) AS late_instances, n_late / n_samples AS late_share
FROM (
    SELECT *, received_at > ts + to_seconds(allowed_delay_s) AS is_late
    FROM (SELECT *, unnest([5, 15, 60, 300, 900]) AS allowed_delay_s FROM merge_sample_store)
)
GROUP BY job, allowed_delay_s
