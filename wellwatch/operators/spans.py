"""Operators for merging spans: closed timestamp or date intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellwatch.functions.clock import HOUR, floor_time

TICK_SPAN_COLUMNS = ("first_tick", "last_tick")


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    *,
    slack: timedelta | int,
    slice_by: Column,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `slack` apart, summing the columns in `sums`.

    Spans are first merged within each value of `slice_by` to split hot keys. The resulting spans are
    disjoint within a slice, so the merge across slices scales with the time range, not the input size.
    """
    sliced = spans.withColumn("_slice", slice_by)
    return _merge(
        _merge(sliced, [*keys, "_slice"], bounds, slack, sums),
        keys,
        bounds,
        slack,
        sums,
    )


def merge_tick_spans(
    spans: DataFrame, keys: Sequence[str], slack: timedelta, sums: Sequence[str] = ()
) -> DataFrame:
    """Apply `merge_spans` to `first_tick` and `last_tick`, for keys whose spans do not overlap."""
    hour = floor_time("first_tick", HOUR)
    return merge_spans(
        spans, keys, TICK_SPAN_COLUMNS, slack=slack, slice_by=hour, sums=sums
    )


def merge_overlapping_tick_spans(
    spans: DataFrame, keys: Sequence[str], slack: timedelta
) -> DataFrame:
    """Apply `merge_tick_spans` to keys with any number of overlapping spans.

    Only the longest span per key and start tick is kept, so a slice has at most one span per tick.
    """
    longest_spans = spans.groupBy(*keys, "first_tick").agg(
        F.max("last_tick").alias("last_tick")
    )
    return merge_tick_spans(longest_spans, keys, slack)


def _merge(
    spans: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    slack: timedelta | int,
    sums: Sequence[str],
) -> DataFrame:
    start_col, end_col = bounds
    key_window = Window.partitionBy(*keys).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = F.col(start_col) <= max_previous_end + F.lit(slack)
    return (
        spans.withColumn(
            "_opening", F.when(is_continuation, None).otherwise(F.col(start_col))
        )
        .withColumn(start_col, F.max("_opening").over(key_window))
        .groupBy(*keys, start_col)
        .agg(F.max(end_col).alias(end_col), *[F.sum(name).alias(name) for name in sums])
    )
