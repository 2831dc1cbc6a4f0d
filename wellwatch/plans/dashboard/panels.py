"""The eleven dashboard panels.

Rate-based panels take precomputed rates, per series or partially aggregated, so that a refresh
computes each rate only once.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.labels import anchor_pattern
from wellwatch.functions.numbers import COMPARISON_DECIMALS, ieee_divide
from wellwatch.functions.text import choose
from wellwatch.operators import vectors
from wellwatch.operators.grid import Grid
from wellwatch.operators.quantiles import histogram_quantile
from wellwatch.operators.series import (
    exclude_label,
    instant_values,
    match_label,
    rate,
    select_series,
)
from wellwatch.plans import metrics
from wellwatch.plans.samples import reading

# Colour bands, keyed by lower bound.
TOTAL_BANDS = {-math.inf: "green"}
ERROR_RATIO_BANDS = {-math.inf: "green", 0.05: "red"}
LATENCY_BANDS = {-math.inf: "green", 0.5: "yellow", 1.0: "red"}
HEALTH_BANDS = {-math.inf: "red", 1.0: "green"}

HEALTH_TEXTS = {0.0: "DOWN", 1.0: "UP"}
NETWORK_DIRECTIONS = {metrics.RECEIVED_BYTES: "rx", metrics.SENT_BYTES: "tx"}


def status_matches(pattern: str) -> Column:
    """Return whether the `status` column fully matches the regex `pattern`."""
    return F.col("status").rlike(anchor_pattern(pattern))


def total_requests(samples: DataFrame, grid: Grid) -> DataFrame:
    """Sum each deployment's raw request counters. The total drops when a process restarts."""
    return vectors.sum_series(
        instant_values(select_series(samples, metrics.REQUESTS), grid)
    )


def error_ratio(request_rates: DataFrame) -> DataFrame:
    """Compute each deployment's 5xx error ratio. Ticks before the first 5xx response have no row."""
    error_rate = F.sum(
        F.when(status_matches(metrics.SERVER_ERROR_PATTERN), F.col("value"))
    )
    ratios = request_rates.groupBy("job", "tick").agg(
        ieee_divide(error_rate, F.sum("value")).alias("value")
    )
    non_null_ratios = ratios.filter(F.col("value").isNotNull())
    return vectors.threshold_bands(
        non_null_ratios, ERROR_RATIO_BANDS, COMPARISON_DECIMALS
    )


def latency_p95(bucket_rates: DataFrame) -> DataFrame:
    """Compute each deployment's overall P95 latency."""
    return vectors.threshold_bands(
        _p95_by_keys(bucket_rates, ["job"]), LATENCY_BANDS, COMPARISON_DECIMALS
    )


def api_status(samples: DataFrame, grid: Grid) -> DataFrame:
    """Label each target UP or DOWN. Ended or stale targets are omitted rather than reported as DOWN."""
    health = reading.target_health(samples, grid).drop("sample_ts")
    return vectors.threshold_bands(
        vectors.map_values(health, "status_text", HEALTH_TEXTS), HEALTH_BANDS
    )


def request_rate_by_handler(request_rates: DataFrame) -> DataFrame:
    """Compute requests per second for each endpoint."""
    return vectors.sum_by(request_rates, "job", "handler")


def latency_p95_by_handler(bucket_rates: DataFrame) -> DataFrame:
    """Compute P95 latency for each endpoint."""
    return _p95_by_keys(bucket_rates, ["job", "handler"])


def error_rates_by_handler(request_rates: DataFrame) -> DataFrame:
    """Compute client and server errors per second for each endpoint."""
    status_class = F.when(status_matches(metrics.CLIENT_ERROR_PATTERN), "4xx").when(
        status_matches(metrics.SERVER_ERROR_PATTERN), "5xx"
    )
    error_rates = request_rates.filter(
        status_matches(f"{metrics.CLIENT_ERROR_PATTERN}|{metrics.SERVER_ERROR_PATTERN}")
    )
    keys = ("job", "status_class", "handler")
    totals = vectors.sum_by(error_rates.withColumn("status_class", status_class), *keys)
    labelled = vectors.annotate(totals, legend="{status_class} - {handler}")
    return labelled.select(*keys, "tick", "legend", "value")


def container_cpu(samples: DataFrame, grid: Grid) -> DataFrame:
    """Compute each container's CPU usage in CPU seconds per second."""
    return _select_container_columns(
        rate(reading.container_samples(samples, metrics.CPU_SECONDS), grid)
    )


def container_memory(samples: DataFrame, grid: Grid) -> DataFrame:
    """Return each container's memory usage in bytes."""
    return _select_container_columns(
        instant_values(reading.container_samples(samples, metrics.MEMORY_BYTES), grid)
    )


def network_io(samples: DataFrame, grid: Grid) -> DataFrame:
    """Compute bytes received and sent per second on each non-virtual host interface."""
    host_samples = match_label(
        samples.filter(F.col("metric").isin(*NETWORK_DIRECTIONS)), "id", metrics.HOST_ID
    )
    non_virtual_samples = exclude_label(
        host_samples, "interface", f"(?s){metrics.VIRTUAL_INTERFACE_PATTERN}"
    )
    rates = rate(non_virtual_samples, grid).withColumn(
        "direction", choose(F.col("metric"), NETWORK_DIRECTIONS)
    )
    labelled = vectors.annotate(
        vectors.with_labels(rates, "interface"), legend="{direction} - {interface}"
    )
    return labelled.select(
        *reading.LABELLED_TARGET_KEYS,
        "direction",
        "tick",
        "interface",
        "legend",
        "value",
    )


def forecast_latency_quantiles(bucket_rates: DataFrame) -> DataFrame:
    """Compute P50, P95 and P99 latency of the forecast endpoint in a single pass over its buckets."""
    forecast_buckets = bucket_rates.filter(F.col("handler") == metrics.FORECAST_HANDLER)
    quantile_by_legend = {
        name.upper(): quantile for name, quantile in reading.QUANTILES.items()
    }
    quantiles = histogram_quantile(
        forecast_buckets, ["job", "tick"], quantile_by_legend
    )
    return quantiles.unpivot(
        ["job", "tick"], list(quantile_by_legend), "legend", "value"
    )


def _p95_by_keys(bucket_rates: DataFrame, keys: Sequence[str]) -> DataFrame:
    return histogram_quantile(
        bucket_rates, [*keys, "tick"], {"value": reading.QUANTILES["p95"]}
    )


def _select_container_columns(vector: DataFrame) -> DataFrame:
    return reading.with_short_id(vector).select(
        *reading.LABELLED_TARGET_KEYS, "tick", "short_id", "value"
    )
