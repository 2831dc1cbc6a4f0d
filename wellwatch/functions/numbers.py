"""Floating-point helpers.

Spark orders NaN above every number and fails on division by zero. Metrics need IEEE 754 semantics
instead: an idle service has a NaN error ratio, which must neither fail a job nor trigger an alert.
"""

import math
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last few bits of a floating-point sum depend on row order. Rounding before a threshold comparison
# keeps the result deterministic for exact ties, such as 14 errors in 280 requests.
COMPARISON_DECIMALS = 9

COMPARISONS = {
    "==": operator.eq,
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
}


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinities."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def fast_round(value: Column, decimals: int) -> Column:
    """Round `value` using double arithmetic, which is much cheaper than Spark's `round`."""
    scale = 10.0**decimals
    needs_rounding = F.abs(value) < 2.0**52 / scale
    return F.when(needs_rounding, F.rint(value * scale) / scale).otherwise(value)


def floor_as_double(value: Column) -> Column:
    """Return the floor of `value` as a double to avoid integer overflow."""
    rounded = F.rint(value)
    return rounded - (rounded > value).cast("double")


def ieee_divide(dividend: Column, divisor: Column) -> Column:
    """Divide, returning NaN for 0/0 and signed infinity for any other number divided by zero."""
    return F.when(divisor == 0, dividend * math.inf).otherwise(
        F.try_divide(dividend, divisor)
    )


def meets_threshold(
    value: Column, op: str, threshold: Column | float, decimals: int | None = None
) -> Column:
    """Compare `value`, optionally rounded to `decimals`, with `threshold`. A NaN value yields false."""
    if op not in COMPARISONS:
        raise ValueError(f"unknown comparison {op!r}; use one of {sorted(COMPARISONS)}")
    operand = value if decimals is None else fast_round(value, decimals)
    return ~F.isnan(value) & COMPARISONS[op](operand, threshold)
