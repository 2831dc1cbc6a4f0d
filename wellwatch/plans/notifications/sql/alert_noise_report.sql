-- uses: alert_episodes, throttle_notifications
WITH episodes AS (
    SELECT *, lag(last_tick) OVER (
        PARTITION BY job, alertname, instance, severity ORDER BY first_tick
    ) AS previous_end
    FROM alert_episodes
)
SELECT job, alertname, count(*) AS n_episodes, count(*) FILTER (ending = 'expired') AS n_expired,
       sum(duration_s)::BIGINT AS firing_s, avg(duration_s) FILTER (ending = 'resolved') AS mean_resolve_s,
       count(*) FILTER (first_tick <= previous_end + INTERVAL 5 MINUTE) AS n_flaps,
       coalesce(max(sent), 0) AS n_messages
FROM episodes
LEFT JOIN (SELECT job, alertname, count(*) AS sent FROM throttle_notifications GROUP BY ALL)
    USING (job, alertname)
GROUP BY ALL
