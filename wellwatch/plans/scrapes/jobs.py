"""Jobs that convert between text snapshots and stored samples."""

from pyspark.sql import DataFrame, SparkSession

from wellwatch.operators.series import TARGET_KEYS
from wellwatch.operators.sizing import repartition_by_keys
from wellwatch.plans.samples.source import read_samples
from wellwatch.plans.samples.store import series_table, dedup_period
from wellwatch.plans.scrapes import export, ingest
from wellwatch.sources.inputs import input_path, read_input
from wellwatch.sources.tables import Table, with_day
from wellwatch.sources.workspace import run_concurrently, resolve_output_dir


def ingest_scrapes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse raw snapshots into samples, adding target health and staleness markers for series that disappear.

    Writes `samples` and `malformed_lines`. Returns the samples.
    """
    output = resolve_output_dir(spark, output)
    raw_scrapes = read_input(spark, source, "scrapes")
    n_lines = ingest.estimated_lines(raw_scrapes)
    scrapes = ingest.distinct_scrapes(
        repartition_by_keys(raw_scrapes, *ingest.SCRAPE_KEY, n_rows=n_lines)
    )
    ingested = ingest.ingest_scrapes(scrapes, n_lines=n_lines)
    samples, _ = run_concurrently(
        spark,
        lambda: series_table(f"{output}/samples").replace(
            with_day(ingested.samples, "ts")
        ),
        lambda: Table(f"{output}/malformed_lines").replace(ingested.malformed_lines),
    )
    return samples.drop("day")


def export_metric_snapshots(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export stored samples as one text snapshot per target and timestamp.

    Writes `scrapes.parquet`, so the output directory can be used as input to `ingest_scrapes`.
    """
    samples = read_samples(spark, source)
    if "received_at" not in samples.columns:
        samples = samples.withColumn("received_at", samples["ts"])
    snapshots = export.export_snapshots(
        repartition_by_keys(samples, *TARGET_KEYS, dedup_period())
    )
    return (
        Table(input_path(resolve_output_dir(spark, output), "scrapes"))
        .replace(snapshots)
        .drop("received_at")
    )
