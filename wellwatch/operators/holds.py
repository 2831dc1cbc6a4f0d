"""Alert hold durations: a condition must stay true for a minimum time before the alert fires."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellwatch.functions.clock import (
    HOUR,
    floor_time,
    to_micros,
    micros_between,
    shift_time,
)
from wellwatch.operators.grid import Grid

PENDING = "pending"
FIRING = "firing"
RESOLVED = "resolved"


def with_alert_state(
    active_df: DataFrame, keys: Sequence[str], hold_micros: Column, grid: Grid
) -> DataFrame:
    """Add `active_at` and `state` to `active_df`, which has a row per key and `tick` where the condition is true.

    A run of consecutive ticks is pending from its first tick, `active_at`, and firing once it has
    lasted `hold_micros`, an expression over the keys. A run that fired gets one resolved row on the
    next tick of the grid, with null in the other columns. An input row with `active_at` already set
    continues a run that began before the input.

    Runs are detected within each hour, then merged across hours using only one row per run and hour.
    """
    if "active_at" not in active_df.columns:
        active_df = active_df.withColumn("active_at", F.lit(None).cast("timestamp"))
    payload_cols = [
        name for name in active_df.columns if name not in (*keys, "active_at")
    ]

    # Gaps and islands: tick - row_number * step is constant across consecutive ticks.
    row_number = F.row_number().over(Window.partitionBy(*keys, "_hour").orderBy("tick"))
    hourly_runs = (
        active_df.withColumn("_hour", floor_time("tick", HOUR))
        .withColumn(
            "_run",
            F.unix_micros("tick") - row_number.cast("bigint") * to_micros(grid.step),
        )
        .groupBy(*keys, "_hour", "_run")
        .agg(
            F.min(F.coalesce("active_at", "tick")).alias("_start"),
            shift_time(F.max("tick"), grid.step).alias("_after"),
            F.collect_list(F.struct(*payload_cols)).alias("_rows"),
        )
    )

    key_window = Window.partitionBy(*keys).orderBy("_start")
    is_run_start = ~F.lag("_after").over(key_window).eqNullSafe(F.col("_start"))
    is_run_end = ~F.lead("_start").over(key_window).eqNullSafe(F.col("_after"))
    runs = hourly_runs.withColumns(
        {"active_at": F.when(is_run_start, F.col("_start")), "_closes": is_run_end}
    ).withColumn("active_at", F.max("active_at").over(key_window))

    has_fired = (
        micros_between("active_at", "_after") - to_micros(grid.step) >= hold_micros
    )
    is_resolved = F.col("_closes") & has_fired & grid.contains(F.col("_after"))
    output_rows = F.when(
        is_resolved, F.concat("_rows", F.array(F.lit(None)))
    ).otherwise(F.col("_rows"))
    state = (
        F.when(F.col("tick").isNull(), RESOLVED)
        .when(micros_between("active_at", "tick") >= hold_micros, FIRING)
        .otherwise(PENDING)
    )
    return (
        runs.select(*keys, "active_at", "_after", F.explode(output_rows).alias("_row"))
        .select(*keys, "_row.*", "active_at", "_after")
        .withColumns({"state": state, "tick": F.coalesce("tick", "_after")})
        .drop("_after")
    )
