"""Linear decline model: production starts at a base rate and decreases by a fixed amount each day.

Totals use closed-form expressions, which avoids iterating over every day in a range.
"""

import sys
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellwatch.functions.numbers import fast_round, floor_as_double

DECIMALS = 2
DECIMAL_SCALE = 10.0**DECIMALS


@dataclass(frozen=True)
class LinearDecline:
    """Column expressions over a well's base production and daily decline. Day indices are zero-based."""

    base: Column
    decline: Column

    @classmethod
    def of_well(cls) -> "LinearDecline":
        """Build the model from the well catalog columns."""
        return cls(F.col("base_prod"), F.col("daily_decline"))

    def production(self, day: Column) -> Column:
        """Return production on `day`, clamped at zero and rounded to two decimals."""
        return fast_round(F.greatest(F.lit(0.0), self._height(day)), DECIMALS)

    def dry_day(self) -> Column:
        """Return the first day with zero production as a double, or null if the well is never depleted."""
        starts_at_zero = self.production(F.lit(0)) == 0
        return F.when(starts_at_zero, 0.0).when(
            self.decline > 0, self._turning_day() + 1
        )

    def producing_days(
        self, first_day: Column, last_day: Column
    ) -> tuple[Column, Column]:
        """Return the subrange of `first_day`..`last_day` with positive production; start > end if empty."""
        turning_day = self._turning_day()
        never_produces = (self.decline == 0) & (self.production(F.lit(0)) == 0)
        start = F.when(
            self.decline < 0, F.greatest(first_day, turning_day + 1)
        ).otherwise(first_day)
        end = F.when(self.decline > 0, F.least(last_day, turning_day)).when(
            never_produces, first_day - 1
        )
        return start, end.otherwise(last_day)

    def has_even_steps(self) -> Column:
        """Check whether the decline is a multiple of 0.01, so that rounded production stays linear."""
        return fast_round(self.decline, DECIMALS) == self.decline

    def volume(self, first_day: Column, last_day: Column) -> Column:
        """Sum the rounded daily production over a range returned by `producing_days`."""
        num_days = (last_day - first_day + 1).cast("double")
        series_sum = (
            num_days * (self.production(first_day) + self.production(last_day)) / 2
        )
        min_production = F.least(self._height(first_day), self._height(last_day))
        scaled_sum = _floor_sum(
            num_days,
            F.abs(self.decline) * DECIMAL_SCALE,
            min_production * DECIMAL_SCALE + 0.5,
        )
        return (
            F.when(num_days <= 0, 0.0)
            .when(self.has_even_steps(), fast_round(series_sum, DECIMALS))
            .otherwise(scaled_sum / DECIMAL_SCALE)
        )

    def _height(self, day: Column) -> Column:
        return self.base - day * self.decline

    def _turning_day(self) -> Column:
        """Return the last day before production crosses the threshold below which it rounds to zero."""
        # Subtracting 0.005 has no effect on a very large base, so the margin is at least its float precision.
        margin = F.greatest(
            F.lit(0.5 / DECIMAL_SCALE), F.abs(self.base) * sys.float_info.epsilon
        )
        return floor_as_double(F.try_divide(self.base - margin, self.decline))


def _floor_sum(count: Column, slope: Column, offset: Column) -> Column:
    """Compute the sum of floor(offset + i * slope) for 0 <= i < `count` in logarithmic time.

    The sum counts the lattice points under a line. Each step removes the integer parts of the slope and
    offset, then swaps the axes, reducing the problem as in the Euclidean algorithm.
    """

    def make_state(total: Column, n: Column, a: Column, b: Column) -> Column:
        return F.struct(total.alias("total"), n.alias("n"), a.alias("a"), b.alias("b"))

    def reduce_step(acc: Column, _: Column) -> Column:
        a, b = acc.a % 1, acc.b % 1
        total = acc.total + acc.n * ((acc.a - a) * (acc.n - 1) / 2 + (acc.b - b))
        y_max = a * acc.n + b
        swapped = make_state(
            total,
            y_max - y_max % 1,
            F.try_divide(F.lit(1.0), a),
            F.try_divide(y_max % 1, a),
        )
        return F.when(y_max >= 1, swapped).otherwise(
            make_state(total, zero, zero, zero)
        )

    zero = F.lit(0.0)
    num_steps = F.ceil(2 * F.least(F.log2(count + 1), F.lit(64.0))).cast("int") + 2
    return F.aggregate(
        F.array_repeat(zero, num_steps),
        make_state(zero, count, slope, offset),
        reduce_step,
    ).total
