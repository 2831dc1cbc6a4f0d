"""Seeded shuffling without a global sort: cumulative row offsets and a keyed permutation of a range."""

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellwatch.operators.joins import size_aware_join
from wellwatch.sources.workspace import materialize_as_table

_NUM_BUCKETS = 2**14
_FEISTEL_ROUNDS = 8


def assign_shuffled_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    id_cols: Sequence[str],
    size_col: str,
    seed: int,
) -> DataFrame:
    """Add `offset`, the sum of `size_col` over the preceding rows of each group in a seeded order.

    The order depends only on the seed and `id_cols`. Each group is hashed into thousands of buckets
    that are summed separately. `df` is read twice, so it should be materialized.
    """
    bucketed = df.withColumn(
        "stretch", F.pmod(F.xxhash64(F.lit(seed), *id_cols), _NUM_BUCKETS)
    )

    def preceding_window(partition_cols: Sequence[str], *order_cols: str) -> Window:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    bucket_totals = bucketed.groupBy(*group_cols, "stretch").agg(
        F.sum(size_col).alias("total")
    )
    bucket_offsets = bucket_totals.select(
        *group_cols,
        "stretch",
        F.sum("total").over(preceding_window(group_cols, "stretch")).alias("origin"),
    )
    sort_keys = [F.xxhash64(F.lit(seed), *id_cols), *id_cols]
    local_offsets = bucketed.withColumn(
        "offset",
        F.sum(size_col).over(preceding_window([*group_cols, "stretch"], *sort_keys)),
    )
    return size_aware_join(
        local_offsets, materialize_as_table(bucket_offsets), [*group_cols, "stretch"]
    ).select(
        *df.columns, (F.zeroifnull("origin") + F.zeroifnull("offset")).alias("offset")
    )


def permute(numbers: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map `numbers` through a keyed permutation of `range(size)`.

    A Feistel network permutes the smallest domain with an even bit width that holds `size` values.
    Out-of-range results are permuted again until in range (cycle walking), which averages under four passes.
    """
    if numbers.size and not 0 <= numbers.min() <= numbers.max() < size:
        raise ValueError(f"numbers must lie in range({size})")
    half_bits = ((size - 1).bit_length() + 1) // 2
    mask = np.uint64(2**half_bits - 1)
    round_keys = [
        np.uint64(xxhash.xxh64_intdigest(key.encode(), i))
        for i in range(_FEISTEL_ROUNDS)
    ]
    result = numbers.astype(np.uint64)
    pending = np.arange(len(numbers))
    while pending.size:
        left = result[pending] >> half_bits
        right = result[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (_splitmix64_finalize(right ^ round_key) & mask)
        result[pending] = left << half_bits | right
        pending = pending[result[pending] >= size]
    return result.astype(np.int64)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
