-- The fields of each `histogram` with its three percentiles.
-- uses: histogram_buckets
WITH counts AS (
    SELECT histogram, bound, max(sum(value)) OVER (PARTITION BY histogram ORDER BY bound) AS n
    FROM histogram_buckets GROUP BY histogram, bound
), steps AS (
    SELECT *, lag(bound, 1, 0) OVER ascending AS lower_bound, lag(n, 1, 0) OVER ascending AS below,
           max(n) FILTER (bound = 'inf'::DOUBLE) OVER (PARTITION BY histogram) AS total,
           count(*) OVER (PARTITION BY histogram) AS n_bounds
    FROM counts WINDOW ascending AS (PARTITION BY histogram ORDER BY bound)
), estimates AS (
    SELECT histogram, pct, arg_min(
               CASE WHEN isinf(bound) THEN lower_bound
                    ELSE lower_bound + (bound - lower_bound) * (pct / 100 * total - below) / (n - below) END,
               bound
           ) FILTER (n_bounds > 1 AND total <> 0 AND round(n / total, 9) >= pct / 100) AS estimate
    FROM (SELECT *, unnest([50, 95, 99]) AS pct FROM steps)
    GROUP BY ALL
)
SELECT unnest(histogram), pct, coalesce(estimate, 'nan'::DOUBLE) AS value FROM estimates
