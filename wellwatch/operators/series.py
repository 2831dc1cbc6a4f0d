"""Operators that convert samples to vectors.

Samples have the columns `metric, job, instance, label_text, ts, value`; a null value is a staleness
marker that ends a series. There is one row per series and timestamp.
A vector has `tick` in place of `ts` and holds the value of every series at every tick of a grid.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.clock import HOUR, MINUTE, floor_time, to_micros
from wellwatch.functions.labels import extract_label, anchor_pattern
from wellwatch.functions.numbers import is_finite
from wellwatch.operators.grid import Grid, explode_times
from wellwatch.operators.lookback import LookbackWindow
from wellwatch.operators.sizing import repartition_by_keys
from wellwatch.operators.slices import TimeSlices

TARGET_KEYS = ("job", "instance")
SERIES_KEYS = ("metric", *TARGET_KEYS, "label_text")

# Identifies one metric of one target. Its series are colocated, so partial aggregation reduces shuffle size.
FAMILY_KEYS = ("metric", *TARGET_KEYS)

LOOKBACK = 5 * MINUTE
RATE_WINDOW = 5 * MINUTE

# Samples with this partitioning need no further shuffle or sort to be evaluated over the default windows.
# Repartitioning by target keeps the rows of a scrape adjacent, as they were ingested.
SAMPLE_SLICES = TimeSlices(SERIES_KEYS, TARGET_KEYS, HOUR, max(LOOKBACK, RATE_WINDOW))


def select_series(
    samples: DataFrame, metric: str, /, **label_filters: str
) -> DataFrame:
    """Select the rows of one metric whose labels have the given values. Missing labels are treated as empty."""
    selected = samples.filter(F.col("metric") == metric)
    for label, value in label_filters.items():
        selected = selected.filter(extract_label(label) == value)
    return selected


def match_label(samples: DataFrame, label: str, pattern: str) -> DataFrame:
    """Keep rows where the label value fully matches a regular expression."""
    return samples.filter(extract_label(label).rlike(anchor_pattern(pattern)))


def exclude_label(samples: DataFrame, label: str, pattern: str) -> DataFrame:
    """Drop rows where the label value fully matches a regular expression."""
    return samples.filter(~extract_label(label).rlike(anchor_pattern(pattern)))


def instant_values(
    samples: DataFrame, grid: Grid, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the latest sample per series within `lookback` of each tick, unless it is a staleness marker."""
    lookback_window = LookbackWindow(SERIES_KEYS, grid, lookback, FAMILY_KEYS)
    validity_intervals = lookback_window.reigns(lookback_window.split(samples)).filter(
        "value IS NOT NULL"
    )
    ticks = explode_times(validity_intervals, "first_tick", "last_tick", grid.step)
    return ticks.selectExpr(*SERIES_KEYS, "tick", "ts AS sample_ts", "value")


def rate(samples: DataFrame, grid: Grid, window: timedelta = RATE_WINDOW) -> DataFrame:
    """Compute each counter's per-second rate of increase over the `window` ending at each tick.

    A decrease is treated as a counter reset, and the pre-reset value is added back. Only finite samples
    are used, and each window needs at least two. Compute rates before summing, because a sum hides resets.
    """
    lookback_window = LookbackWindow(SERIES_KEYS, grid, window, FAMILY_KEYS)
    previous = f"lag(value) {lookback_window.slices.over()}"
    finite_samples = lookback_window.split(samples.filter(is_finite("value")))
    endpoints = lookback_window.range_ends(
        finite_samples,
        ["ts", "value"],
        step=f"IF(value < {previous}, {previous}, NULL)",
    )
    # Subtract the first value from its pre-reset peak first, so a huge value does not round away later increases.
    increase_expr = "(coalesce(first_step, 0) - first_value) + later_steps + last_value"
    increases = endpoints.withColumn("increase", F.expr(increase_expr))
    return extrapolate_rate(increases, window).selectExpr(*SERIES_KEYS, "tick", "value")


def extrapolate_rate(increases: DataFrame, window: timedelta) -> DataFrame:
    """Extrapolate the `increase` between the first and last samples to the window, as a per-second `value`.

    If a window boundary is at least 1.1 average sample intervals away, the series is assumed to start or end
    inside the window and is extrapolated by only half an interval. Counters are never extrapolated below zero.
    """

    def build_extrapolation_sql(distance: str) -> str:
        return f"IF(({distance}) * gaps * 10 >= span * 11, span / gaps / 2, {distance})"

    return (
        increases.filter("n_samples > 1")
        .selectExpr(
            "*",
            "n_samples - 1 AS gaps",
            "unix_micros(last_ts) - unix_micros(first_ts) AS span",
        )
        .selectExpr(
            "*",
            build_extrapolation_sql(
                f"unix_micros(first_ts) - unix_micros(tick) + {to_micros(window)}"
            )
            + " AS head",
            build_extrapolation_sql("unix_micros(tick) - unix_micros(last_ts)")
            + " AS tail",
            "IF(increase > 0 AND first_value >= 0, span * (first_value / increase), NULL) AS since_zero",
        )
        .selectExpr("*", "(span + least(head, since_zero) + tail) / span AS stretch")
        .selectExpr("*", f"increase * stretch / {window.total_seconds()}D AS value")
    )


def with_previous_in_hour(samples: DataFrame) -> DataFrame:
    """Return the finite samples with the `previous` value and `previous_ts` within their series and hour.

    `is_last` marks each hour's last sample. The result is partitioned as `TimeSlices(SERIES_KEYS)`.
    """
    slices = TimeSlices(SERIES_KEYS, FAMILY_KEYS, HOUR)
    sliced = slices.prepare(samples)
    return sliced.filter(is_finite("value")).selectExpr(
        "*",
        f"lag(value) {slices.over()} AS previous",
        f"lag(ts) {slices.over()} AS previous_ts",
        f"lead(ts) {slices.over()} IS NULL AS is_last",
    )


def repartition_by_hour(vector: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each tick's `hour` and repartition by `keys` and `hour`, so grouping by both needs no further shuffle.

    Use this for aggregations that combine few rows, whose own shuffle would scatter each series by tick.
    """
    return repartition_by_keys(
        vector.withColumn("hour", floor_time("tick", HOUR)), *keys, "hour"
    )


def aggregate_over_time(
    vector: DataFrame,
    keys: Sequence[str],
    grid: Grid,
    window: timedelta,
    **aggregates: str,
) -> DataFrame:
    """Compute the named SQL aggregates of a vector's `value` over the closed `window` ending at each tick.

    Every non-empty window produces a row, even if its tick falls in a gap or after the series has ended.
    """
    lookback_window = LookbackWindow(keys, grid, window)
    return lookback_window.aggregate(
        lookback_window.split(vector.selectExpr(*keys, "tick AS ts", "value")),
        **aggregates,
    )


def max_over_time(
    vector: DataFrame, keys: Sequence[str], grid: Grid, window: timedelta
) -> DataFrame:
    """Compute the maximum value of a vector over the closed `window` ending at each tick."""
    return aggregate_over_time(vector, keys, grid, window, value="max(value)")
