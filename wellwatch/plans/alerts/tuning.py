"""Backtesting of alert rules with candidate thresholds and hold durations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.clock import SECOND, elapsed_time, to_micros
from wellwatch.functions.numbers import meets_threshold
from wellwatch.functions.text import choose
from wellwatch.operators.frames import union_all
from wellwatch.operators.grid import Grid
from wellwatch.operators.spans import merge_tick_spans
from wellwatch.plans.alerts.rules import HIGH_ERROR_RATE, HIGH_LATENCY, AlertRule
from wellwatch.sources.workspace import materialize

THRESHOLDS = {HIGH_ERROR_RATE: (0.01, 0.05, 0.1), HIGH_LATENCY: (0.5, 1.0, 2.5)}
HOLD_SECONDS = (0, 60, 120, 300)


def threshold_sweep(
    samples: DataFrame,
    grid: Grid,
    thresholds: Mapping[AlertRule, Sequence[float]] = THRESHOLDS,
    hold_seconds: Sequence[int] = HOLD_SECONDS,
) -> DataFrame:
    """Compute how often and how long deployment-wide rules would have fired under each setting.

    Signals are computed once, and runs of consecutive breaching ticks once per threshold. A hold
    duration only shortens each run.
    """
    signals = materialize(
        union_all(
            rule.signal(samples, grid).select(
                "job", F.lit(rule.name).alias("alertname"), "tick", "value"
            )
            for rule in thresholds
        )
    )
    alert_name = F.col("alertname")
    thresholds_by_alert = {
        rule.name: F.lit(list(map(float, values)))
        for rule, values in thresholds.items()
    }
    condition_by_alert = {
        rule.name: meets_threshold(
            F.col("value"), rule.op, F.col("threshold"), rule.decimals
        )
        for rule in thresholds
    }
    keys = ["job", "alertname", "threshold"]
    candidates = signals.withColumn(
        "threshold", F.explode(choose(alert_name, thresholds_by_alert))
    )
    breaches = candidates.filter(choose(alert_name, condition_by_alert)).select(
        *keys, F.col("tick").alias("first_tick"), F.col("tick").alias("last_tick")
    )
    # Placeholder rows with null bounds keep settings that have no runs in the result.
    runs = union_all(
        [
            merge_tick_spans(breaches, keys, grid.step),
            candidates.select(*keys).distinct(),
        ]
    )

    hold_end = F.timestamp_micros(
        F.unix_micros("first_tick") + F.col("hold_s").cast("bigint") * to_micros(SECOND)
    )
    firing_ticks = (elapsed_time("fired_at", "last_tick", grid.step) + 1).cast("bigint")
    return (
        runs.withColumn("hold_s", F.explode(F.lit(list(hold_seconds))))
        .withColumn("fired_at", F.when(hold_end <= F.col("last_tick"), hold_end))
        .groupBy(*keys, "hold_s")
        .agg(
            F.count("first_tick").alias("n_runs"),
            F.count("fired_at").alias("n_fired"),
            F.coalesce(F.sum(firing_ticks), F.lit(0)).alias("firing_ticks"),
            F.min("fired_at").alias("first_fired"),
        )
    )
