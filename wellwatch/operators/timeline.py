"""Unbounded window computations that avoid sending all rows of a key to one task.

This is a parallel prefix scan. Each key's rows are split into slices, and each slice is aggregated to one
summary row. A pass over the summaries gives each slice its initial state, so slices are scanned independently.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellwatch.functions.clock import HOUR, to_micros
from wellwatch.operators.sizing import repartition_by_keys

DAYS_PER_SLICE = 366

_MIN_TIME_POSITION = -(2**61)


def time_position(time_col: str) -> Column:
    """Convert a timestamp to an integer sort position, with nulls first."""
    return F.coalesce(F.unix_micros(time_col), F.lit(_MIN_TIME_POSITION))


@dataclass(frozen=True)
class Timeline:
    """Orders each key's rows by the integer `position`, partitioned into slices of `width` positions.

    If `n_rows` is set, it is used to size the tasks that scan the slices.
    """

    keys: Sequence[str]
    position: Column
    width: int
    n_rows: int = 0

    @classmethod
    def by_time(
        cls,
        keys: Sequence[str],
        time_col: str = "ts",
        width: timedelta = HOUR,
        n_rows: int = 0,
    ) -> "Timeline":
        """Create a timeline ordered by a timestamp column, with nulls first."""
        return cls(keys, time_position(time_col), to_micros(width), n_rows)

    @classmethod
    def by_date(cls, keys: Sequence[str], date_col: str) -> "Timeline":
        """Create a timeline ordered by a date column."""
        return cls(keys, F.unix_date(date_col), DAYS_PER_SLICE)

    def running_sum(self, df: DataFrame, **columns: Column) -> DataFrame:
        """Add the cumulative sum of each named column, including the current row."""
        return self._scan(df, columns, F.sum, F.sum, Window.currentRow)

    def previous(self, df: DataFrame, **columns: Column) -> DataFrame:
        """Add the last non-null value of each named column before the current row."""

        def get_last_non_null(name: str) -> Column:
            return F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_position")))

        return self._scan(
            df,
            columns,
            get_last_non_null,
            lambda name: F.last(name, ignorenulls=True),
            -1,
        )

    def following(self, df: DataFrame, **columns: Column) -> DataFrame:
        """Add the first non-null value of each named column after the current row."""
        return replace(self, position=-self.position).previous(df, **columns)

    def _scan(
        self,
        df: DataFrame,
        columns: Mapping[str, Column],
        summarize: Callable[[str], Column],
        accumulate: Callable[[str], Column],
        frame_end: int,
    ) -> DataFrame:
        sliced = df.withColumns(
            {
                **columns,
                "_position": self.position,
                "_slice": F.floor(self.position / self.width),
            }
        )
        summaries = sliced.groupBy(*self.keys, "_slice").agg(
            *[summarize(name).alias(name) for name in columns]
        )
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        initial_states = summaries.withColumns(
            {name: accumulate(name).over(preceding_window) for name in columns}
        )
        # An initial state row has a null position, so it sorts first in its slice. The leading hash
        # lets the sort compare one number instead of long, similar strings.
        running_window = (
            Window.partitionBy("_hash", *self.keys, "_slice")
            .orderBy(F.col("_position").asc_nulls_first())
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        combined = sliced.unionByName(initial_states, allowMissingColumns=True)
        if self.n_rows:
            combined = repartition_by_keys(
                combined, *self.keys, "_slice", n_rows=self.n_rows
            )
        return (
            combined.withColumn("_hash", F.xxhash64(*self.keys, "_slice"))
            .withColumns(
                {name: accumulate(name).over(running_window) for name in columns}
            )
            .filter(F.col("_position").isNotNull())
            .drop("_hash", "_position", "_slice")
        )
