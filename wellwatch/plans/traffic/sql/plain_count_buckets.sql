-- uses: observed_requests, latency_bounds
SELECT {job: job, handler: handler} AS histogram, bound,
       (count(*) FILTER (duration_s <= bound))::DOUBLE AS value
FROM observed_requests, latency_bounds
GROUP BY ALL
