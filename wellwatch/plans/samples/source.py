"""Read samples from an input directory's raw table, falling back to a `samples` table written by a job.

The `samples` table is faster to read: it is already deduplicated and supports partition pruning by
metric and day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellwatch.functions.clock import timestamp_literal, utc_date
from wellwatch.operators.frames import union_all
from wellwatch.operators.grid import Grid
from wellwatch.operators.series import LOOKBACK, RATE_WINDOW, SAMPLE_SLICES
from wellwatch.plans.samples.store import series_table, select_latest_samples
from wellwatch.sources import files
from wellwatch.sources.inputs import input_path, filter_by_job, read_input

_STORED_SCHEMA = "metric string, job string, instance string, label_text string, ts timestamp, value double, day date"


def read_samples(
    spark: SparkSession, source: str, job: str | None = None, sliced: bool = False
) -> DataFrame:
    """Read samples for one or all deployments, deduplicated to one value per series and timestamp.

    Series and time filters are pushed down through the deduplication to the scan.

    With `sliced`, raw samples are deduplicated within `SAMPLE_SLICES`, which avoids another shuffle in
    `instant_values`, `rate` and `with_previous_in_hour`. Some samples then appear in two slices, so any
    other consumer must call `drop_slicing`.
    """
    samples, is_deduplicated = _read_source(spark, source)
    slices = SAMPLE_SLICES if sliced else None
    return filter_by_job(
        (
            samples.drop("day")
            if is_deduplicated
            else select_latest_samples(samples, slices=slices)
        ),
        job,
    )


def read_grid(spark: SparkSession, source: str) -> Grid:
    """Build the grid through the latest sample. For stored samples, only the latest day partition is read."""
    samples, is_deduplicated = _read_source(spark, source)
    days = (
        files.list_partition_values(spark, f"{source}/samples", "day")
        if is_deduplicated
        else []
    )
    return Grid.through(samples.filter(F.col("day") == max(days)) if days else samples)


def read_history(
    spark: SparkSession, source: str, job: str | None = None, sliced: bool = False
) -> tuple[DataFrame, Grid]:
    """Return `read_samples` for one or all deployments, and the grid through the latest sample overall."""
    return read_samples(spark, source, job, sliced), read_grid(spark, source)


def read_for_grid(
    spark: SparkSession, source: str, grid: Grid, job: str | None = None
) -> DataFrame:
    """Read only the samples needed for instant values and rates on `grid`, which must have a start."""
    extended_grid = grid.extended_back(max(LOOKBACK, RATE_WINDOW))
    samples, is_deduplicated = _read_source(spark, source)
    samples = filter_by_job(samples.filter(extended_grid.contains(F.col("ts"))), job)
    if not is_deduplicated:
        return select_latest_samples(samples)
    first_day, last_day = (
        utc_date(timestamp_literal(bound))
        for bound in (extended_grid.start, extended_grid.end)
    )
    return samples.filter(F.col("day").between(first_day, last_day)).drop("day")


def read_with_hosts(spark: SparkSession, source: str) -> DataFrame:
    """Read samples, including those from host agents if the directory contains `host_samples`."""
    tables = [read_samples(spark, source)]
    if files.exists(spark, input_path(source, "host_samples")):
        tables.append(select_latest_samples(read_input(spark, source, "host_samples")))
    return union_all(tables)


def _read_source(spark: SparkSession, source: str) -> tuple[DataFrame, bool]:
    """Return the directory's samples and whether they are already deduplicated."""
    stored_table = series_table(f"{source}/samples")
    if files.exists(spark, input_path(source, "metric_samples")) or not files.exists(
        spark, stored_table.path
    ):
        return read_input(spark, source, "metric_samples"), False
    return stored_table.read(spark, StructType.fromDDL(_STORED_SCHEMA)), True
