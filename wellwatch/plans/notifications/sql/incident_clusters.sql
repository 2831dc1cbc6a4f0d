-- uses: alert_episodes
WITH RECURSIVE episodes AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, nullif(split_part(instance, ':', 1), '') AS machine
    FROM alert_episodes
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM episodes a JOIN episodes b
    ON a.first_tick <= b.last_tick AND b.first_tick <= a.last_tick
    WHERE a.job = b.job OR a.machine = b.machine
), reached(id, origin) AS (
    SELECT id, id FROM episodes
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT job, alertname, instance, severity, first_tick,
       min(first_tick) OVER whole AS incident_start,
       (min((first_tick, job)) OVER whole)[2] AS incident_job,
       max(last_tick) OVER whole AS incident_end,
       count(*) OVER whole AS n_episodes, count(DISTINCT job) OVER whole AS n_jobs
FROM episodes JOIN (SELECT id, min(origin) AS incident FROM reached GROUP BY id) USING (id)
WINDOW whole AS (PARTITION BY incident)
