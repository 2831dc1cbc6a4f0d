-- uses: stored_samples
WITH counters AS (
    SELECT *, lag(ts) OVER series AS previous_ts, lag(value) OVER series AS previous
    FROM stored_samples
    WHERE regexp_matches(metric, '_(total|bucket|sum|count)$') AND isfinite(value)
    WINDOW series AS (PARTITION BY metric, job, instance, label_text ORDER BY ts)
), ticks AS (
    SELECT *, time_bucket(INTERVAL 15 SECOND, ts) + to_seconds(15 * unnest(range(21))) AS tick
    FROM counters
), ranges AS (
    SELECT metric, job, instance, label_text, tick, count(*) - 1 AS gaps, arg_min(value, ts) AS initial,
           arg_max(value, ts) - initial + coalesce(sum(previous) FILTER (
               value < previous AND epoch_us(tick) - epoch_us(previous_ts) <= 300000000
           ), 0) AS increase,
           epoch_us(max(ts)) - epoch_us(min(ts)) AS span,
           epoch_us(min(ts)) - epoch_us(tick) + 300000000 AS to_start,
           epoch_us(tick) - epoch_us(max(ts)) AS to_end
    FROM ticks
    WHERE tick BETWEEN ts AND (SELECT max(ts) FROM stored_samples)
    GROUP BY metric, job, instance, label_text, tick
    HAVING gaps > 0
), edges AS (
    SELECT *, CASE WHEN 10 * gaps * to_start >= 11 * span THEN span / gaps / 2 ELSE to_start END AS head,
              CASE WHEN 10 * gaps * to_end >= 11 * span THEN span / gaps / 2 ELSE to_end END AS tail,
              CASE WHEN increase > 0 AND initial >= 0 THEN span * initial / increase END AS to_zero
    FROM ranges
)
SELECT metric, job, instance, label_text, tick,
       increase * (span + least(head, to_zero) + tail) / span / 300 AS value
FROM edges
