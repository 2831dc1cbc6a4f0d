-- uses: alert_episodes, firing_alerts
SELECT other.alertname AS source_alert, episode.alertname AS target_alert, count(*) AS n_covered,
       count(DISTINCT job) AS n_jobs, n_episodes, n_covered / n_episodes AS share
FROM (SELECT *, count(*) OVER (PARTITION BY alertname) AS n_episodes FROM alert_episodes) episode
JOIN (SELECT DISTINCT job, alertname, tick AS first_tick FROM firing_alerts) other USING (job, first_tick)
WHERE other.alertname <> episode.alertname
GROUP BY source_alert, target_alert, n_episodes
