"""Small DataFrame utilities."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the greatest row by `order_by` for each key. Null sorts lowest and NaN highest.

    Uses an aggregate rather than a window function, so rows are partially aggregated before the shuffle.
    """
    max_df = df.groupBy(*keys).agg(
        F.max(ordering_struct(df, keys, order_by)).alias("_winner")
    )
    return max_df.selectExpr(
        *[name if name in keys else f"_winner.{name}" for name in df.columns]
    )


def ordering_struct(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Build a struct that sorts by `order_by` and contains every non-key column."""
    skip_cols = {*keys, *(name for name in order_by if isinstance(name, str))}
    return F.struct(*order_by, *[name for name in df.columns if name not in skip_cols])


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def repartition_for_compute(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions before a row-expanding or compute-heavy step.

    Adaptive query execution sizes tasks by input bytes and would otherwise coalesce these rows into a few
    partitions.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)
