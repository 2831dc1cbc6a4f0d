-- uses: panel_quantiles
SELECT job, tick, 'P' || pct AS legend, value FROM panel_quantiles WHERE handler = '/api/v1/forecast'
