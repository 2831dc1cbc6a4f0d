"""The evaluation grid: the timestamps (ticks) at which series are evaluated, all in a single query plan."""

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.clock import (
    EPOCH,
    SECOND,
    ceil_time,
    to_micros,
    from_epoch_micros,
    shift_time,
    timestamp_literal,
)

EVALUATION_STEP = 15 * SECOND


@dataclass(frozen=True)
class Grid:
    """Epoch-aligned ticks at intervals of `step`, from the optional `start` to `end`, inclusive."""

    end: datetime
    start: datetime | None = None
    step: timedelta = EVALUATION_STEP

    def __post_init__(self) -> None:
        if self.step <= timedelta(0):
            raise ValueError("step must be positive")
        if any(
            bound is not None and bound.tzinfo is None
            for bound in (self.start, self.end)
        ):
            raise ValueError("start and end must carry a time zone")

    @classmethod
    def through(cls, df: DataFrame, time_col: str = "ts") -> "Grid":
        """Create a grid that ends at the maximum `time_col` in `df`."""
        max_micros = df.select(F.unix_micros(F.max(time_col))).first()[0]
        return cls(end=EPOCH if max_micros is None else from_epoch_micros(max_micros))

    @property
    def last_tick(self) -> datetime:
        """The last tick at or before `end`."""
        return self.end - (self.end - EPOCH) % self.step

    def last(self, duration: timedelta) -> "Grid":
        """Return a copy of the grid that starts `duration` before its last tick."""
        return replace(self, start=self.last_tick - duration)

    def extended_back(self, duration: timedelta) -> "Grid":
        """Return the grid with its start, if set, moved `duration` earlier."""
        return (
            self if self.start is None else replace(self, start=self.start - duration)
        )

    def contains(self, timestamp: Column) -> Column:
        """Check whether `timestamp` is within the grid's bounds, inclusive."""
        within_end = timestamp <= timestamp_literal(self.end)
        return (
            within_end
            if self.start is None
            else within_end & (timestamp >= timestamp_literal(self.start))
        )

    def clip_start(self, timestamp: Column) -> Column:
        """Return the later of `timestamp` and the grid's start, if set."""
        return (
            timestamp
            if self.start is None
            else F.greatest(timestamp, timestamp_literal(self.start))
        )

    def clip_end(self, timestamp: Column) -> Column:
        """Return the earlier of `timestamp` and the grid's end."""
        return F.least(timestamp, timestamp_literal(self.end))


def explode_times(
    df: DataFrame,
    start: Column | str,
    end: Column | str,
    step: timedelta,
    output_col: str = "tick",
) -> DataFrame:
    """Explode each row into one row per `step` from `start` to `end`, inclusive. Empty ranges are dropped."""
    start_micros = F.unix_micros(start)
    end_micros = F.unix_micros(end)
    times = F.when(
        start_micros <= end_micros,
        F.sequence(start_micros, end_micros, F.lit(to_micros(step)).cast("bigint")),
    )
    return df.withColumn(output_col, F.explode(times)).withColumn(
        output_col, F.timestamp_micros(output_col)
    )


def explode_to_ticks(samples: DataFrame, grid: Grid, lookback: timedelta) -> DataFrame:
    """Explode each sample into one row per grid `tick` in `[ts, ts + lookback]`."""
    first_tick = ceil_time(grid.clip_start(F.col("ts")), grid.step)
    return explode_times(
        samples, first_tick, grid.clip_end(shift_time("ts", lookback)), grid.step
    )
