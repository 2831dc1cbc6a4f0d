"""Evaluate series over a fixed lookback window at each tick.

Partitioning a window by series alone would send the full history of a hot series to one task, so
series are also partitioned by time slice. Rows near the end of a slice are replicated into the next,
so each slice can be evaluated independently and only one shuffle is needed.

Window bounds are computed with integer arithmetic on microseconds, written as SQL expressions.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.clock import to_micros
from wellwatch.operators.grid import Grid
from wellwatch.operators.slices import TimeSlices

# Slice width as a multiple of the lookback, so one row in twelve is replicated.
WINDOWS_PER_SLICE = 12


class LookbackWindow:
    """The closed window `[tick - lookback, tick]` for each key at each tick of a grid.

    Call `split` first and pass its result to one of the other methods. `shuffle_keys` sets `TimeSlices.together`.
    """

    def __init__(
        self,
        keys: Sequence[str],
        grid: Grid,
        lookback: timedelta,
        shuffle_keys: Sequence[str] = (),
    ) -> None:
        self.slices = TimeSlices(
            keys, shuffle_keys, max(lookback, grid.step) * WINDOWS_PER_SLICE, lookback
        )
        self._visible = grid.extended_back(lookback)
        self._reach = to_micros(lookback)
        self._step = to_micros(grid.step)
        self._width = to_micros(self.slices.width)

        # Bounds on the ticks whose window contains a row: overall, within its slice, and as the latest row.
        self._from = (
            "_at" if grid.start is None else f"greatest(_at, {to_micros(grid.start)})"
        )
        self._until = f"least(_at + {self._reach}, {to_micros(grid.end)})"
        self._slice_from = f"greatest({self._from}, _slice)"
        self._slice_until = f"least({self._until}, _slice + {self._width - 1})"
        self._latest_until = f"least({self._slice_until}, _next - 1)"

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row to every slice with a window that can contain it. Rows must be unique by keys and `ts`."""
        sliced = self.slices.prepare(df.filter(self._visible.contains(F.col("ts"))))
        is_in_range = f"{self._slice_from} <= {self._slice_until}"
        return sliced.selectExpr("*", "unix_micros(ts) AS _at").filter(is_in_range)

    def reigns(self, sliced: DataFrame) -> DataFrame:
        """Add the validity interval `[first_tick, last_tick]` during which each row is the latest in the window.

        Rows that are not the latest at any tick are dropped.
        """
        last_tick = f"{self._latest_until} - pmod({self._latest_until}, {self._step})"
        return (
            self._with_next(sliced)
            .selectExpr(
                "*",
                f"timestamp_micros({_round_up_sql(self._slice_from, self._step)}) AS first_tick",
                f"timestamp_micros({last_tick}) AS last_tick",
            )
            .filter("first_tick <= last_tick")
            .drop("_at", "_slice", "_hash", "_next")
        )

    def range_ends(
        self, sliced: DataFrame, columns: Sequence[str], step: str = "double(NULL)"
    ) -> DataFrame:
        """Return `n_samples` and the `columns` of the window's first and last rows, for each key and tick.

        Output columns are named `first_<column>` and `last_<column>`. The SQL expression `step` is evaluated
        on the rows after the first: `first_step` is its earliest non-null value and `later_steps` is the
        sum of the rest. A row is exploded only to the ticks where it is first, last or has a non-null
        step, so the cost does not grow with the lookback.
        """
        previous_expired_at = (
            f"greatest({self._slice_from}, _previous + {self._reach + 1})"
        )
        previous_valid_until = f"least({self._slice_until}, _previous + {self._reach})"
        first_row_ticks = _multiples_sql(
            self._step, previous_expired_at, self._slice_until
        )
        last_row_ticks = _multiples_sql(
            self._step, self._slice_from, self._latest_until
        )
        step_ticks = _multiples_sql(self._step, self._slice_from, previous_valid_until)
        ticks = f"CASE _role WHEN 0 THEN {first_row_ticks} WHEN 1 THEN {last_row_ticks} ELSE {step_ticks} END"
        has_earlier_step = f"coalesce(_earlier_step + {self._reach} >= _tick, false)"
        agg_exprs = [
            "max(_number) - min(_number) + 1 AS n_samples",
            f"max(IF(_role = 2 AND NOT {has_earlier_step}, _step, NULL)) AS first_step",
            f"sum(IF(_role = 2 AND {has_earlier_step}, _step, 0)) AS later_steps",
        ]
        for role, prefix in enumerate(("first", "last")):
            agg_exprs += [
                f"max(IF(_role = {role}, {name}, NULL)) AS {prefix}_{name}"
                for name in columns
            ]
        has_step = "_step IS NOT NULL AND _previous IS NOT NULL"
        preceding_window = self.slices.over(
            "ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        return (
            self._with_next(
                sliced,
                f"lag(_at) {self.slices.over()} AS _previous",
                f"row_number() {self.slices.over()} AS _number",
                f"{step} AS _step",
            )
            .selectExpr(
                "*",
                f"max(IF({has_step}, _previous, NULL)) {preceding_window} AS _earlier_step",
            )
            .selectExpr(
                "*", f"explode(IF({has_step}, array(0, 1, 2), array(0, 1))) AS _role"
            )
            .selectExpr("*", f"explode({ticks}) AS _tick")
            .groupBy(*self.slices.partition, F.timestamp_micros("_tick").alias("tick"))
            .agg(*map(F.expr, agg_exprs))
            .drop("_hash", "_slice")
        )

    def aggregate(self, sliced: DataFrame, **aggregates: str) -> DataFrame:
        """Compute the named SQL aggregates of `value` for each key and tick with a non-empty window.

        Input timestamps must be aligned to ticks.
        """
        gap_filled = (
            self._with_next(sliced)
            .selectExpr(
                "*",
                f"explode({_multiples_sql(self._step, '_at', self._latest_until)}) AS _tick",
            )
            .withColumn("value", F.expr("IF(_tick = _at, value, NULL)"))
        )
        # Gaps are filled for a full lookback after each row, so any rows that the ROWS frame
        # includes from outside the time range have null values.
        sliding_window = self.slices.over(
            f"_tick ROWS {self._reach // self._step} PRECEDING"
        )
        return (
            gap_filled.withColumns(
                {
                    name: F.expr(f"{sql} {sliding_window}")
                    for name, sql in aggregates.items()
                }
            )
            .filter(f"_tick >= {self._slice_from}")
            .selectExpr(
                *self.slices.keys, "timestamp_micros(_tick) AS tick", *aggregates
            )
        )

    def _with_next(self, sliced: DataFrame, *extra_exprs: str) -> DataFrame:
        return sliced.selectExpr(
            "*", f"lead(_at) {self.slices.over()} AS _next", *extra_exprs
        )


def _round_up_sql(value: str, step: int) -> str:
    return f"({value}) + pmod(-({value}), {step})"


def _multiples_sql(step: int, low: str, high: str) -> str:
    """Build SQL for the array of multiples of `step` in `[low, high]`, or null if there are none."""
    first = _round_up_sql(low, step)
    return f"IF({first} <= {high}, sequence({first}, {high}, {step}L), NULL)"
