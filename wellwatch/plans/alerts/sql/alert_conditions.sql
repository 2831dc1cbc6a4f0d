-- uses: target_health, error_ratio, latency_p95, recent_downtime
SELECT job, 'APIDown' AS alertname, instance, tick, value, 60 AS hold_s, 'critical' AS severity,
       'La instancia ' || instance || ' lleva mas de 1 minuto sin responder.' AS description,
       'Scrapes of the instance keep failing' AS summary
FROM target_health WHERE value = 0
UNION ALL
SELECT job, 'HighErrorRate', '', tick, value, 120, 'warning',
       'Mas del 5% de los requests estan fallando con 5xx en los ultimos 5 minutos.',
       'Too many requests end in server errors'
FROM error_ratio WHERE NOT isnan(value) AND round(value, 9) > 0.05
UNION ALL
SELECT job, 'HighLatency', '', tick, value, 120, 'warning',
       'El percentil 95 de latencia supera 1 segundo en los ultimos 5 minutos.',
       'The slowest requests take too long'
FROM latency_p95 WHERE NOT isnan(value) AND round(value, 9) > 1
UNION ALL
SELECT job, 'APIRecovered', instance, tick, value, 300, 'info',
       'La API ' || instance
           || ' volvio a estar disponible y lleva 5 minutos estable despues de un periodo de downtime.',
       'The instance is stable again after downtime'
FROM target_health JOIN recent_downtime USING (job, instance, tick) WHERE value = 1 AND was_down = 1
