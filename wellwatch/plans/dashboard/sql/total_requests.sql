-- uses: instant_values
SELECT job, tick, sum(value) AS value FROM instant_values WHERE metric = 'http_requests_total' GROUP BY ALL
