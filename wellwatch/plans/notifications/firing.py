"""Derive which alerts are firing at each tick from the reports received by the router.

The core data model is the span: an alert with a `first_tick`, a `last_tick` and a `description`.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.clock import (
    MICROSECOND,
    MINUTE,
    ceil_time,
    elapsed_time,
    shift_time,
)
from wellwatch.operators.frames import max_row_per_key, repartition_for_compute
from wellwatch.operators.grid import EVALUATION_STEP, Grid, explode_times
from wellwatch.operators.holds import FIRING, RESOLVED
from wellwatch.operators.lookback import LookbackWindow
from wellwatch.operators.spans import merge_tick_spans

GROUP_KEYS = ("job", "alertname")
MEMBER_KEYS = ("instance", "severity")
ALERT_KEYS = (*GROUP_KEYS, *MEMBER_KEYS)

RESOLVE_TIMEOUT = 5 * MINUTE
INHIBITING_SEVERITY = "critical"
INHIBITED_SEVERITY = "warning"


def latest_reports_per_tick(
    updates: DataFrame, step: timedelta = EVALUATION_STEP
) -> DataFrame:
    """Return the latest firing or resolved report per alert and tick, preferring resolved on ties."""
    reports = (
        updates.filter(F.col("state").isin(FIRING, RESOLVED))
        .fillna("", [*MEMBER_KEYS, "description"])
        .withColumns(
            {"tick": ceil_time("ts", step), "resolved": F.col("state") == RESOLVED}
        )
        .select("tick", *ALERT_KEYS, "ts", "resolved", "description")
    )
    return max_row_per_key(
        reports, ["tick", *ALERT_KEYS], ["ts", "resolved", "description"]
    ).drop("tick")


def firing_spans(
    reports: DataFrame, grid: Grid, resolve_timeout: timedelta = RESOLVE_TIMEOUT
) -> DataFrame:
    """Return each firing report's validity span, which ends at the next report or on timeout."""
    return (
        _report_validity_spans(reports, grid, resolve_timeout)
        .filter(~F.col("resolved"))
        .drop("resolved")
    )


def history_to_spans(history: DataFrame) -> DataFrame:
    """Convert the firing rows of an alert history to single-tick spans."""
    bounds = [F.col("tick").alias(name) for name in ("first_tick", "last_tick")]
    return history.filter(F.col("state") == FIRING).select(
        *ALERT_KEYS, *bounds, "description"
    )


def firing_alerts(spans: DataFrame, grid: Grid) -> DataFrame:
    """Explode spans into one row per firing alert and tick, with the report's time and description."""
    return explode_times(spans, "first_tick", "last_tick", grid.step).select(
        *ALERT_KEYS, "tick", F.col("ts").alias("updated_at"), "description"
    )


def alert_episodes(
    reports: DataFrame, grid: Grid, resolve_timeout: timedelta = RESOLVE_TIMEOUT
) -> DataFrame:
    """Return each alert's continuous firing periods, marked as resolved, expired or open."""
    # A resolved report becomes an empty span, so it merges only with the episode it resolves.
    is_resolved = F.col("resolved")
    last_tick = F.when(is_resolved, shift_time("first_tick", -grid.step)).otherwise(
        F.col("last_tick")
    )
    spans = _report_validity_spans(reports, grid, resolve_timeout).withColumns(
        {"last_tick": last_tick, "resolutions": is_resolved.cast("int")}
    )
    next_tick = shift_time("last_tick", grid.step)
    end_status = F.when(~grid.contains(next_tick), "open").when(
        F.col("resolutions") > 0, RESOLVED
    )
    return (
        merge_tick_spans(spans, ALERT_KEYS, grid.step, sums=["resolutions"])
        .filter(F.col("first_tick") <= F.col("last_tick"))
        .withColumn("duration_s", elapsed_time("first_tick", next_tick).cast("bigint"))
        .withColumn("ending", end_status.otherwise("expired"))
        .drop("resolutions")
    )


def inhibit_alerts(
    targets: DataFrame,
    sources: DataFrame,
    equal_labels: Sequence[str],
    output_col: str = "muted",
) -> DataFrame:
    """Flag targets in `output_col` when a source matching on `equal_labels` fires at the same tick."""
    join_keys = [*equal_labels, "tick"]
    inhibitors = (
        sources.select(*join_keys).distinct().withColumn(output_col, F.lit(True))
    )
    return targets.join(inhibitors.hint("merge"), join_keys, "left").fillna(
        False, [output_col]
    )


def flag_inhibited_warnings(firing: DataFrame) -> DataFrame:
    """Flag whether each firing warning is inhibited by a critical alert of the same name, or of any name."""
    critical = firing.filter(F.col("severity") == INHIBITING_SEVERITY)
    warnings = firing.filter(F.col("severity") == INHIBITED_SEVERITY)
    flagged = inhibit_alerts(
        inhibit_alerts(warnings, critical, GROUP_KEYS),
        critical,
        ["job"],
        "muted_by_any",
    )
    return flagged.select(*GROUP_KEYS, "instance", "tick", "muted", "muted_by_any")


def group_alerts(
    episodes: DataFrame, grid: Grid, by: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Summarize the firing and newly resolved members of each group at each tick."""
    end_tick = grid.clip_end(shift_time("last_tick", grid.step))
    ticks = explode_times(
        repartition_for_compute(episodes, *ALERT_KEYS, "first_tick"),
        "first_tick",
        end_tick,
        grid.step,
    )
    is_firing = F.col("tick") <= F.col("last_tick")
    firing_instance = F.when(is_firing & (F.col("instance") != ""), F.col("instance"))
    return ticks.groupBy(*by, "tick").agg(
        F.when(F.count_if(is_firing) > 0, FIRING).otherwise(RESOLVED).alias("status"),
        F.count_if(is_firing).alias("n_firing"),
        F.count_if(~is_firing).alias("n_resolved"),
        F.sort_array(F.collect_set(firing_instance)).alias("instances"),
    )


def _report_validity_spans(
    reports: DataFrame, grid: Grid, resolve_timeout: timedelta
) -> DataFrame:
    lookback = LookbackWindow(ALERT_KEYS, grid, resolve_timeout - MICROSECOND)
    return lookback.reigns(lookback.split(reports))
