"""Restart impact analysis: whether a restart, such as a new release, raised an instance's error ratio."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.clock import ceil_time, floor_time, shift_time
from wellwatch.functions.numbers import meets_threshold
from wellwatch.operators.grid import Grid
from wellwatch.operators.series import RATE_WINDOW, TARGET_KEYS, select_series
from wellwatch.operators.timeline import Timeline
from wellwatch.plans import metrics
from wellwatch.plans.alerts.rules import HIGH_ERROR_RATE, AlertRule
from wellwatch.plans.dashboard.panels import status_matches
from wellwatch.plans.samples.reading import request_rates
from wellwatch.plans.samples.summaries import counter_resets
from wellwatch.sources.workspace import materialize


def restart_impact(
    samples: DataFrame, grid: Grid, rule: AlertRule = HIGH_ERROR_RATE
) -> DataFrame:
    """Compare the request rate and error ratio in the rate windows before and after each restart.

    The window before ends with the old process's last sample and the one after starts with the new
    process's first. `verdict` classifies the restart by which windows meet the threshold of `rule`:
    `regressed`, `fixed`, `still_failing` or `healthy`. It is `unknown` if either window had no traffic.
    """
    tick_by_side = {
        "before": floor_time("previous_ts", grid.step),
        "after": ceil_time(shift_time("ts", RATE_WINDOW), grid.step),
    }
    restart_ticks = (
        _detect_restarts(samples)
        .withColumns(tick_by_side)
        .unpivot([*TARGET_KEYS, "ts"], list(tick_by_side), "side", "tick")
    )
    error_rate = F.sum(
        F.when(status_matches(metrics.SERVER_ERROR_PATTERN), F.col("value")).otherwise(
            0.0
        )
    )
    traffic = (
        request_rates(samples, grid)
        .groupBy(*TARGET_KEYS, "tick")
        .agg(
            F.sum("value").alias("rate"),
            F.try_divide(error_rate, F.sum("value")).alias("error_ratio"),
        )
    )
    agg_exprs = [
        F.max(F.when(F.col("side") == side, F.col(name))).alias(f"{name}_{side}")
        for name in ("rate", "error_ratio")
        for side in tick_by_side
    ]

    def breaches_threshold(side: str) -> Column:
        return meets_threshold(
            F.col(f"error_ratio_{side}"), rule.op, rule.threshold, rule.decimals
        )

    failing_before = breaches_threshold("before")
    failing_after = breaches_threshold("after")
    verdict = (
        F.when(failing_before & failing_after, "still_failing")
        .when(~failing_before & failing_after, "regressed")
        .when(failing_before & ~failing_after, "fixed")
        .when(~failing_before & ~failing_after, "healthy")
    )
    return (
        restart_ticks.join(traffic, [*TARGET_KEYS, "tick"], "left")
        .groupBy(*TARGET_KEYS, F.col("ts").alias("restarted_at"))
        .agg(*agg_exprs)
        .withColumn("verdict", verdict.otherwise("unknown"))
    )


def _detect_restarts(samples: DataFrame) -> DataFrame:
    """Return the first request counter reset after each restart.

    A series only reappears with its next request, so its reset may be observed much later. A reset is
    dropped as a duplicate if the target had another reset since the series' previous sample.
    """
    resets = materialize(counter_resets(select_series(samples, metrics.REQUESTS)))
    with_previous_reset = Timeline.by_time(TARGET_KEYS).previous(
        resets, earlier_fall=F.col("ts")
    )
    return with_previous_reset.filter(
        F.col("earlier_fall").isNull() | (F.col("earlier_fall") <= F.col("previous_ts"))
    )
