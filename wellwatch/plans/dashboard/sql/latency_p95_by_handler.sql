-- uses: panel_quantiles
SELECT job, handler, tick, value FROM panel_quantiles WHERE pct = 95 AND handler IS NOT NULL
