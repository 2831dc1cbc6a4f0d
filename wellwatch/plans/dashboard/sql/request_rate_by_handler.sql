-- uses: request_rates
SELECT job, handler, tick, sum(value) AS value FROM request_rates GROUP BY ALL
