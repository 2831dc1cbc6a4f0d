"""Quantiles: estimated from cumulative histogram buckets, or computed exactly from raw values."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellwatch.functions.numbers import COMPARISON_DECIMALS, fast_round

# Values are grouped into logarithmic bins about 1% wide. Doubles span roughly 2,100 powers of two,
# which bounds the number of bins per group.
_BINS_PER_DOUBLING = 64
_MIN_EXPONENT = -1075
_CELLS_PER_BIN = 2**16


def histogram_quantile(
    buckets: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate the named quantiles per key from buckets with an upper `bound` and a cumulative `value`.

    Null bounds are ignored, values with equal bounds are summed, and counts are made monotonic with a
    running maximum. A quantile is interpolated linearly within its bucket, or is the highest finite
    bound if it falls in the +Inf bucket. The result is NaN if the histogram is empty, has no +Inf
    bucket or has only that bucket.
    """
    bound_window = Window.partitionBy("_hash", *keys).orderBy("bound")
    preceding_window = bound_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = bound_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cdf = (
        buckets.groupBy(*keys, "bound")
        .agg(F.sum(F.when(F.col("bound").isNotNull(), F.col("value"))).alias("value"))
        # Filter on the sum to prevent predicate pushdown, which would parse the bound again at the scan.
        .filter(F.col("value").isNotNull())
        .withColumn("_hash", F.xxhash64(*keys))
        .withColumns(
            {
                "lower": F.lag("bound", default=0.0).over(bound_window),
                "below": F.max("value").over(preceding_window),
                "total": F.max("value").over(full_window),
            }
        )
        .withColumns(
            {
                "count": F.greatest("value", "below"),
                "below": F.coalesce("below", F.lit(0)),
            }
        )
        .withColumn(
            "share", fast_round(F.try_divide("count", "total"), COMPARISON_DECIMALS)
        )
    )
    is_valid = (F.max("bound") == math.inf) & (F.count("*") > 1) & (F.max("total") != 0)

    def estimate_quantile(quantile: float) -> Column:
        candidate_bound = F.when(F.col("share") >= quantile, F.col("bound"))
        return F.when(
            is_valid, F.min_by(_interpolate_quantile(quantile), candidate_bound)
        ).otherwise(math.nan)

    estimates = [
        estimate_quantile(quantile).alias(name) for name, quantile in quantiles.items()
    ]
    return cdf.groupBy("_hash", *keys).agg(*estimates).drop("_hash")


def _interpolate_quantile(quantile: float) -> Column:
    upper = F.col("bound")
    lower = F.col("lower")
    count_below = F.col("below")
    fraction = F.try_divide(
        quantile * F.col("total") - count_below, F.col("count") - count_below
    )
    return F.when(upper == math.inf, lower).otherwise(
        lower + (upper - lower) * fraction
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of `value_col`, returning one `value` per key and `pct`.

    Values must be finite. To avoid sorting or collecting a whole group, counts per narrow bin locate the
    bin containing each rank. That bin's value range, however small, is split into equal-width cells, and
    only the distinct values in the matching cell are sorted.
    """
    value = F.col("value")
    magnitude = F.floor((F.log2(F.abs(value)) - _MIN_EXPONENT) * _BINS_PER_DOUBLING)
    value_counts = (
        df.groupBy(*keys, F.col(value_col).alias("value"))
        .agg(F.count("*").alias("n"))
        .withColumn(
            "bin", F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
        )
    )
    bin_counts = (
        value_counts.groupBy(*keys, "bin")
        .agg(
            F.sum("n").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")
        )
        .withColumn("total", F.sum("n").over(Window.partitionBy(*keys)))
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .withColumn("rank", F.col("pct") * F.col("total"))
    )

    group_keys = [*keys, "pct"]
    fraction = F.zeroifnull(
        F.try_divide(value - F.col("low"), F.col("high") - F.col("low"))
    )
    bin_values = value_counts.join(
        _find_rank_bucket(bin_counts, group_keys, "bin"), [*keys, "bin"]
    )
    bin_values = bin_values.select(
        *group_keys,
        "rank",
        F.floor(fraction * _CELLS_PER_BIN).alias("cell"),
        "value",
        "n"
    )
    cell_counts = bin_values.groupBy(*group_keys, "rank", "cell").agg(
        F.sum("n").alias("n")
    )
    cell_values = bin_values.drop("rank").join(
        _find_rank_bucket(cell_counts, group_keys, "cell"), [*group_keys, "cell"]
    )
    return _find_rank_bucket(cell_values, [*group_keys, "cell"], "value").select(
        *group_keys, "value"
    )


def _find_rank_bucket(
    counts: DataFrame, group_keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the bucket of `n` values that contains each group's `rank`, with the rank made relative to it.

    Ranks are scaled by 100 to keep the arithmetic in integers.
    """
    preceding_count = F.sum("n").over(
        Window.partitionBy(*group_keys).orderBy(order_col)
    ) - F.col("n")
    ranked = counts.withColumn("rank", F.col("rank") - 100 * preceding_count)
    return ranked.filter(F.col("rank").between(1, 100 * F.col("n"))).drop("n")
