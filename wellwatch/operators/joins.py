"""Joins that handle skewed join keys."""

import math
from collections.abc import Sequence
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from wellwatch.functions.clock import MINUTE, floor_time, to_micros
from wellwatch.operators.frames import get_shuffle_partitions, union_all
from wellwatch.operators.grid import explode_times
from wellwatch.operators.timeline import Timeline, time_position

BROADCAST_LIMIT_BYTES = 32 * 2**20
HOT_KEY_SHARE = 0.002

_KEY_BUCKETS = 2**16
_SALTS_PER_PARTITION = 8
_SALTED_TYPES = ("string", "bigint", "int", "double", "date", "timestamp")
_BYTES_PER_FIELD = 8
_AS_OF_SLICE = 5 * MINUTE


def size_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Run an inner or any left join, broadcasting `lookup` only if it is at most `broadcast_limit` bytes.

    The lookup should be cheap to compute or materialized. `facts` is computed once; if it is
    shuffled, splitting skewed partitions is left to adaptive query execution (AQE).
    """
    can_broadcast = _measure_size_bytes(lookup) <= broadcast_limit
    return facts.join(
        lookup.hint("broadcast" if can_broadcast else "merge"), list(join_keys), how
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    size_bound: int | None = None,
) -> DataFrame:
    """Join like `size_aware_join`, for `facts` that may have hot keys and a `lookup` with few rows per key.

    Pass `size_bound` to skip measuring the lookup. If it is too large to broadcast, hot keys are
    salted and only their lookup rows are replicated. Detecting hot keys takes an extra scan of `facts`,
    so it should also be cheap to read.
    """
    if (size_bound or _measure_size_bytes(lookup)) <= broadcast_limit:
        return facts.join(F.broadcast(lookup), list(join_keys), how)

    salt_col = f"_salt_{uuid4().hex}"
    n_salts = _salt_count(facts, join_keys)
    hash_cols = [
        name
        for name, dtype in facts.dtypes
        if name.isidentifier() and dtype in _SALTED_TYPES
    ]
    # Hashing the partition ID spreads exact duplicates across salts and is stable across task retries.
    salted_facts = facts.withColumn(
        salt_col, F.pmod(F.hash(F.spark_partition_id(), *hash_cols), n_salts)
    )
    replicated_lookup = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*join_keys, salt_col], how
    ).drop(salt_col)


def interval_overlap_join(
    left: DataFrame,
    left_bounds: tuple[str, str],
    right: DataFrame,
    right_bounds: tuple[str, str],
    join_keys: Sequence[str],
    bin_size: timedelta,
) -> DataFrame:
    """Join rows with equal keys whose closed time intervals overlap. Zero-length intervals are supported.

    Time bins are added to the join key, which limits comparisons to rows in the same bin and splits
    hot keys. To avoid duplicates, a pair is kept only in the bin where its overlap starts.
    """

    def explode_to_bins(df: DataFrame, bounds: tuple[str, str]) -> DataFrame:
        return explode_times(
            df, floor_time(bounds[0], bin_size), bounds[1], bin_size, "_cell"
        )

    overlap_start = F.greatest(left_bounds[0], right_bounds[0])
    overlaps = overlap_start <= F.least(left_bounds[1], right_bounds[1])
    return (
        explode_to_bins(left, left_bounds)
        .join(explode_to_bins(right, right_bounds).hint("merge"), [*join_keys, "_cell"])
        .filter(overlaps & (overlap_start >= F.col("_cell")))
        .drop("_cell")
    )


def as_of_join(
    events: DataFrame,
    time_col: str,
    versions: DataFrame,
    valid_from_col: str,
    join_keys: Sequence[str],
) -> DataFrame:
    """Join each event to the latest version of its key with `valid_from_col` at or before `time_col`.

    A null `valid_from_col` means no lower bound, and unmatched events are dropped. Both sides are
    unioned and sorted into one timeline, which avoids a per-key cross join of events and versions.
    """
    # Versions get even positions and events odd ones, so a version sorts first when timestamps tie.
    version_order = time_position(valid_from_col) * 2
    payload = F.struct(*[name for name in versions.columns if name not in join_keys])
    combined = union_all(
        [
            events.withColumn("_order", time_position(time_col) * 2 + 1),
            versions.select(
                *join_keys, version_order.alias("_order"), payload.alias("_version")
            ),
        ]
    )
    timeline = Timeline(join_keys, F.col("_order"), 2 * to_micros(_AS_OF_SLICE))
    return (
        timeline.previous(combined, _in_force=F.col("_version"))
        .filter(F.col("_version").isNull() & F.col("_in_force").isNotNull())
        .select(*events.columns, "_in_force.*")
    )


def _salt_count(facts: DataFrame, join_keys: Sequence[str]) -> Column:
    """Return the salt count for each row's key: proportional to its row share for a hot key, otherwise 1.

    Keys are counted in a fixed number of hash buckets, which bounds the data collected to the driver.
    """
    bucket = F.pmod(F.hash(*join_keys), _KEY_BUCKETS)
    counts = dict(facts.groupBy(bucket).count().collect())
    n_rows = sum(counts.values())
    total_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(facts)
    hot_salts = {
        key: math.ceil(total_salts * n / n_rows)
        for key, n in counts.items()
        if n > HOT_KEY_SHARE * n_rows
    }
    buckets, salt_counts = (
        F.lit(list(items)).cast("array<int>")
        for items in (hot_salts.keys(), hot_salts.values())
    )
    return F.coalesce(
        F.try_element_at(F.map_from_arrays(buckets, salt_counts), bucket), F.lit(1)
    )


def _measure_size_bytes(df: DataFrame) -> int:
    """Scan a DataFrame to measure its approximate size in bytes."""
    return df.select(F.sum(_value_size_bytes(F.struct("*"), df.schema))).first()[0] or 0


def _value_size_bytes(value: Column, dtype: DataType) -> Column:
    base_size = F.lit(_BYTES_PER_FIELD).cast("bigint")
    if isinstance(dtype, StructType):
        return sum(
            (_value_size_bytes(value[field.name], field.dataType) for field in dtype),
            base_size,
        )
    if isinstance(dtype, MapType):
        arrays = [
            (F.map_keys(value), dtype.keyType),
            (F.map_values(value), dtype.valueType),
        ]
        return sum(
            (
                _value_size_bytes(array, ArrayType(element_type))
                for array, element_type in arrays
            ),
            base_size,
        )
    if isinstance(dtype, ArrayType):
        total = F.aggregate(
            value,
            base_size,
            lambda acc, item: acc + _value_size_bytes(item, dtype.elementType),
        )
        return F.coalesce(total, base_size)
    if isinstance(dtype, StringType | BinaryType):
        return base_size + F.zeroifnull(F.octet_length(value))
    return base_size
