"""Read-only alert queries over the samples in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from wellwatch.plans.alerts import restarts, rules, tuning
from wellwatch.plans.samples import availability
from wellwatch.plans.samples.source import (
    read_grid,
    read_history,
    read_samples,
    read_with_hosts,
)


def outage_episodes(
    spark: SparkSession, source: str, job: str | None = None
) -> DataFrame:
    """List each target's outages, including their recovery and whether the down alert fired."""
    samples = read_samples(spark, source, job)
    grid = read_grid(spark, source)
    return availability.outage_episodes(samples, grid, rules.API_DOWN.hold)


def alert_threshold_sweep(
    spark: SparkSession, source: str, job: str | None = None
) -> DataFrame:
    """Backtest the error and latency rules with alternative thresholds and hold durations."""
    return tuning.threshold_sweep(*read_history(spark, source, job, sliced=True))


def restart_impact(
    spark: SparkSession, source: str, job: str | None = None
) -> DataFrame:
    """List instance restarts and whether failures increased afterwards, as a rollback signal."""
    return restarts.restart_impact(*read_history(spark, source, job, sliced=True))
