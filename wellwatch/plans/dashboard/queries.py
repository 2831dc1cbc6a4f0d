"""Panel and capacity queries over the full history of an input directory."""

from pyspark.sql import DataFrame, SparkSession

from wellwatch.plans.dashboard import capacity, panels
from wellwatch.plans.samples.reading import bucket_rates, request_rates
from wellwatch.plans.samples.source import (
    read_for_grid,
    read_grid,
    read_history,
    read_samples,
)


def total_requests(
    spark: SparkSession, source: str, job: str | None = None
) -> DataFrame:
    """Return the sum of each deployment's raw request counters per tick."""
    return panels.total_requests(*read_history(spark, source, job, sliced=True))


def error_ratio(spark: SparkSession, source: str, job: str | None = None) -> DataFrame:
    """Return each deployment's 5xx error ratio and its colour band."""
    return panels.error_ratio(
        request_rates(*read_history(spark, source, job, sliced=True))
    )


def latency_p95(spark: SparkSession, source: str, job: str | None = None) -> DataFrame:
    """Return each deployment's overall P95 latency and its colour band."""
    return panels.latency_p95(
        bucket_rates(*read_history(spark, source, job, sliced=True))
    )


def api_status(spark: SparkSession, source: str, job: str | None = None) -> DataFrame:
    """Return each target's UP or DOWN status per tick."""
    return panels.api_status(*read_history(spark, source, job, sliced=True))


def request_rate_by_handler(
    spark: SparkSession, source: str, job: str | None = None
) -> DataFrame:
    """Return requests per second by deployment and endpoint."""
    return panels.request_rate_by_handler(
        request_rates(*read_history(spark, source, job, sliced=True))
    )


def latency_p95_by_handler(
    spark: SparkSession, source: str, job: str | None = None
) -> DataFrame:
    """Return P95 latency by deployment and endpoint."""
    return panels.latency_p95_by_handler(
        bucket_rates(*read_history(spark, source, job, sliced=True))
    )


def error_rates_by_handler(
    spark: SparkSession, source: str, job: str | None = None
) -> DataFrame:
    """Return client and server errors per second by deployment and endpoint."""
    return panels.error_rates_by_handler(
        request_rates(*read_history(spark, source, job, sliced=True))
    )


def container_cpu(
    spark: SparkSession, source: str, job: str | None = None
) -> DataFrame:
    """Return each container's CPU seconds per second, with its short ID."""
    return panels.container_cpu(*read_history(spark, source, job, sliced=True))


def container_memory(
    spark: SparkSession, source: str, job: str | None = None
) -> DataFrame:
    """Return each container's memory usage per tick, with its short ID."""
    return panels.container_memory(*read_history(spark, source, job, sliced=True))


def network_io(spark: SparkSession, source: str, job: str | None = None) -> DataFrame:
    """Return bytes received and sent per second by host interface, excluding loopback and dummy interfaces."""
    return panels.network_io(*read_history(spark, source, job, sliced=True))


def forecast_latency_quantiles(
    spark: SparkSession, source: str, job: str | None = None
) -> DataFrame:
    """Return P50, P95 and P99 latency of each deployment's forecast endpoint."""
    return panels.forecast_latency_quantiles(
        bucket_rates(*read_history(spark, source, job, sliced=True))
    )


def container_sizing(
    spark: SparkSession, source: str, job: str | None = None
) -> DataFrame:
    """Return each container's lifetime CPU and memory statistics, for setting resource limits."""
    return capacity.container_sizing(*read_history(spark, source, job, sliced=True))


def memory_growth_trend(
    spark: SparkSession, source: str, job: str | None = None
) -> DataFrame:
    """Return each container's memory trend, projected one hour ahead to detect leaks."""
    return capacity.memory_trend(
        read_samples(spark, source, job), read_grid(spark, source)
    )
