"""Read-only queries over the time series in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from wellwatch.operators import series
from wellwatch.plans.metrics import is_counter
from wellwatch.plans.samples import audits, availability, reading
from wellwatch.plans.samples.source import read_history, read_samples
from wellwatch.plans.samples.store import select_latest_samples
from wellwatch.sources.inputs import read_input


def select_series(spark: SparkSession, source: str) -> DataFrame:
    """Select raw samples by metric name and equality, pattern or exclusion label matchers."""
    return reading.apply_named_selectors(read_samples(spark, source))


def instant_values(spark: SparkSession, source: str) -> DataFrame:
    """Align each series to the grid, using its latest sample within a five-minute lookback."""
    return series.instant_values(*read_history(spark, source, sliced=True))


def counter_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute each counter's per-second rate over a five-minute window at every tick."""
    samples, grid = read_history(spark, source, sliced=True)
    return series.rate(samples.filter(is_counter()), grid)


def histogram_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute each histogram's P50, P95 and P99 latency from its bucket rates."""
    return reading.histogram_quantiles(*read_history(spark, source, sliced=True))


def mean_latency(spark: SparkSession, source: str) -> DataFrame:
    """Compute each histogram's mean latency as its duration rate divided by its request rate."""
    return reading.mean_latency(*read_history(spark, source, sliced=True))


def recent_downtime(spark: SparkSession, source: str) -> DataFrame:
    """Report at every tick whether each target was down within the last 30 minutes."""
    return reading.recent_downtime(*read_history(spark, source, sliced=True))


def target_availability(spark: SparkSession, source: str) -> DataFrame:
    """Compute each deployment's hourly availability, distinguishing partial from total outages."""
    return availability.hourly_availability(*read_history(spark, source, sliced=True))


def series_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Report which labels drive series cardinality for each metric and deployment."""
    return audits.series_cardinality(read_input(spark, source, "metric_samples"))


def histogram_integrity(spark: SparkSession, source: str) -> DataFrame:
    """Find invalid latency histogram snapshots that would distort quantiles."""
    return audits.find_invalid_histograms(read_samples(spark, source))
