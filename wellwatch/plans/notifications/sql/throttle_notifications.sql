-- Each group is followed from one examination to the next.
-- uses: firing_alerts, routing_times
WITH RECURSIVE unmuted AS (
    SELECT * FROM firing_alerts
    QUALIFY severity <> 'warning'
        OR NOT bool_or(severity = 'critical') OVER (PARTITION BY job, alertname, tick)
), member_sets AS MATERIALIZED (
    SELECT job, alertname, tick, list_sort(list([instance, severity])) AS members FROM unmuted GROUP BY ALL
), examinations(job, alertname, tick, opened_at, last_members, last_sent) AS (
    SELECT job, alertname, min(tick) + INTERVAL 30 SECOND, min(tick), NULL::VARCHAR[][], NULL::TIMESTAMPTZ
    FROM member_sets GROUP BY job, alertname
    UNION ALL
    SELECT job, alertname,
           CASE WHEN members IS NULL THEN reopens + INTERVAL 30 SECOND ELSE tick + INTERVAL 5 MINUTE END,
           CASE WHEN members IS NULL THEN reopens ELSE opened_at END,
           members,
           CASE WHEN members IS NULL THEN NULL
                WHEN members = last_members AND tick < last_sent + INTERVAL 1 HOUR THEN last_sent
                ELSE tick END
    FROM (
        SELECT exam.*, members, (
            SELECT min(later.tick) FROM member_sets later
            WHERE later.job = exam.job AND later.alertname = exam.alertname AND later.tick > exam.tick
        ) AS reopens
        FROM examinations exam LEFT JOIN member_sets USING (job, alertname, tick)
    )
    WHERE members IS NOT NULL OR reopens IS NOT NULL
)
SELECT job, alertname, tick, opened_at,
       CASE WHEN last_sent IS NULL THEN 'first'
            WHEN members IS NULL THEN 'resolved'
            WHEN members = last_members THEN 'repeat'
            ELSE 'change' END AS reason,
       coalesce(len(members), 0) AS n_firing
FROM examinations LEFT JOIN member_sets USING (job, alertname, tick)
WHERE tick <= (SELECT max(ts) FROM routing_times)
  AND (members IS DISTINCT FROM last_members OR tick >= last_sent + INTERVAL 1 HOUR)
