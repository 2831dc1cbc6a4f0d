"""Store one value per series and timestamp, handling duplicate and late-arriving samples."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    elapsed_time,
    floor_time,
    to_micros,
    micros_between,
)
from wellwatch.functions.labels import label_text_from_map
from wellwatch.operators.frames import max_row_per_key
from wellwatch.operators.series import SERIES_KEYS, TARGET_KEYS
from wellwatch.operators.sizing import repartition_by_keys
from wellwatch.operators.slices import TimeSlices
from wellwatch.sources.merged import ConflictSink, UpsertTable, with_bucket
from wellwatch.sources.tables import Table, with_day

# The timestamp comes first because it resolves comparisons earliest when rows are sorted for aggregation.
SAMPLE_KEY = ("ts", *SERIES_KEYS)
PARTITION_COLUMNS = ("day", "hour", "bucket")

_BUCKETS_PER_HOUR = 4
_DEDUP_PERIOD = 10 * MINUTE


def precedence() -> list[Column | str]:
    """Return the deduplication ordering: prefer the earliest received row, then the greatest value."""
    return [-F.unix_micros("received_at"), "value"]


def canonicalize_labels(raw_samples: DataFrame) -> DataFrame:
    """Replace the label map of raw samples with canonical `label_text`."""
    labelled = raw_samples.withColumn("label_text", label_text_from_map("labels"))
    return labelled.select(*SERIES_KEYS, "ts", "received_at", "value")


def dedup_period() -> Column:
    """Return a sample's period start. By default, `select_latest_samples` partitions by target and period."""
    return floor_time("ts", _DEDUP_PERIOD)


def select_latest_samples(
    raw_samples: DataFrame, n_rows: int | None = None, slices: TimeSlices | None = None
) -> DataFrame:
    """Deduplicate to one row per series and timestamp by `precedence`, keeping staleness markers.

    Duplicates are rare, so rows are shuffled in input order, with each scrape's rows adjacent, and sorted
    afterwards. The output is clustered by series. Pass `n_rows` if the input is not read directly from files.

    With `slices`, rows are deduplicated within each slice and returned in the `TimeSlices.prepare` layout.
    Duplicates share a timestamp, so they are replicated together and every slice keeps the same row.
    """
    canonical = canonicalize_labels(raw_samples)
    if slices:
        # Placing the columns that vary within a scrape next to each other improves shuffle compression.
        reordered = canonical.select(
            "ts", "received_at", *TARGET_KEYS, "metric", "value", "label_text"
        )
        deduplicated = max_row_per_key(
            slices.prepare(reordered, n_rows), (*slices.partition, "ts"), precedence()
        )
        return deduplicated.select(*canonical.columns, "_slice", "_hash")
    repartitioned = repartition_by_keys(
        canonical, *TARGET_KEYS, dedup_period(), n_rows=n_rows
    )
    # Pack the series/period hash and the time offset into one number that resolves nearly all sort comparisons.
    hash_prefix = F.shiftleft(
        F.xxhash64(*SERIES_KEYS, "_period"), to_micros(_DEDUP_PERIOD).bit_length()
    )
    sort_key = hash_prefix + micros_between("_period", "ts")
    keyed = repartitioned.withColumn("_period", dedup_period()).withColumn(
        "_order", sort_key
    )
    deduplicated = max_row_per_key(
        keyed, ("_order", *SAMPLE_KEY, "_period"), precedence()
    )
    return deduplicated.drop("_order", "_period")


def union_with_landed_samples(
    stored: DataFrame, raw_samples: DataFrame, slices: TimeSlices, n_rows: int
) -> DataFrame:
    """Union `stored` with deduplicated `raw_samples` of other timestamps, in the `TimeSlices.prepare` layout."""
    combined = canonicalize_labels(raw_samples).unionByName(
        stored, allowMissingColumns=True
    )
    reordered = combined.select(
        "ts", "received_at", *TARGET_KEYS, "metric", "value", "label_text"
    )
    deduplicated = max_row_per_key(
        slices.prepare(reordered, n_rows), (*slices.partition, "ts"), precedence()
    )
    return deduplicated.select(*stored.columns, "_slice", "_hash")


def series_table(path: str, time_col: str = "ts") -> Table:
    """Define a series table partitioned by day and metric, and clustered by time."""
    return Table(
        path, ["day", "metric"], [time_col], cluster_time=time_col, free_text="metric"
    )


def cell_partitioned_table(path: str, time_col: str = "ts") -> Table:
    """Define a `series_table` that is also partitioned by hour and series bucket.

    A merge rewrites only the affected partitions. Files are sorted by series, which reduces both file
    size and shuffle size.
    """
    partition_cols = ["day", "metric", "hour", "bucket"]
    return replace(
        series_table(path, time_col),
        partition_by=partition_cols,
        sort_by=[*TARGET_KEYS, "label_text", time_col],
    )


def with_cell_columns(df: DataFrame, table: Table) -> DataFrame:
    """Add the `PARTITION_COLUMNS` of a `cell_partitioned_table`."""
    time_col = table.cluster_time
    hour = elapsed_time(floor_time(time_col, DAY), time_col, HOUR).cast("int")
    return with_bucket(
        with_day(df, time_col).withColumn("hour", hour),
        table,
        SERIES_KEYS,
        _BUCKETS_PER_HOUR,
    )


def sample_store(path: str, conflicts_path: str) -> UpsertTable:
    """Define the persistent sample table. Upserted batches need canonical labels and `with_cell_columns`."""
    conflicts = ConflictSink("value", Table(conflicts_path, ["day"]))
    return UpsertTable(
        cell_partitioned_table(path), SAMPLE_KEY, precedence(), conflicts
    )
