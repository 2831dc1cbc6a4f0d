-- uses: stored_samples, label_sets
WITH carried AS (
    SELECT job, metric, unnest(map_keys(labels)) AS label_name, unnest(map_values(labels)) AS label_value
    FROM (SELECT DISTINCT metric, job, instance, label_text FROM stored_samples)
    JOIN label_sets USING (label_text)
)
SELECT job, metric, label_name, sum(n)::BIGINT AS n_series, count(*) AS n_values,
       first(label_value ORDER BY n DESC, label_value) AS top_value, max(n) AS top_series
FROM (SELECT *, count(*) AS n FROM carried GROUP BY ALL)
GROUP BY ALL
