"""Queries over stored samples: selectors, and the vectors shared by dashboards and alerts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.clock import MINUTE
from wellwatch.functions.exposition import parse_bound
from wellwatch.functions.labels import extract_label, anchor_pattern, drop_label
from wellwatch.operators.grid import Grid
from wellwatch.operators.quantiles import histogram_quantile
from wellwatch.operators.series import (
    SERIES_KEYS,
    TARGET_KEYS,
    repartition_by_hour,
    instant_values,
    match_label,
    aggregate_over_time,
    rate,
    select_series,
)
from wellwatch.operators.vectors import (
    compare_bool,
    divide_series,
    label_replace,
    with_labels,
)
from wellwatch.plans import metrics

LABELLED_TARGET_KEYS = (*TARGET_KEYS, "label_text")
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
DOWNTIME_LOOKBACK = 30 * MINUTE


def health_samples(samples: DataFrame) -> DataFrame:
    """Select the samples of each target's single health series."""
    return select_series(samples, metrics.UP).filter(F.col("label_text") == "")


def container_samples(samples: DataFrame, metric: str) -> DataFrame:
    """Select a metric's container samples, excluding the host and other cgroups."""
    return match_label(
        select_series(samples, metric), "id", metrics.CONTAINER_ID_PATTERN
    )


def with_short_id(containers: DataFrame) -> DataFrame:
    """Add `short_id`, the prefix of the container ID."""
    return label_replace(
        containers, "short_id", "$1", "id", metrics.CONTAINER_SHORT_ID_PATTERN
    )


def with_bucket_bound(buckets: DataFrame) -> DataFrame:
    """Add `bound`, the `le` label parsed as a number, or null if it is missing or invalid."""
    return buckets.withColumn("bound", extract_label("le")).withColumn(
        "bound", parse_bound(F.col("bound"))
    )


def apply_named_selectors(samples: DataFrame) -> DataFrame:
    """Apply four common selectors in a single pass, tagging each match with its `selector`."""

    def label_matches(name: str, pattern: str) -> Column:
        return extract_label(name).rlike(anchor_pattern(pattern))

    is_forecast = extract_label("handler") == metrics.FORECAST_HANDLER
    is_host = extract_label("id") == metrics.HOST_ID
    selectors = {
        "forecast_errors": (
            metrics.REQUESTS,
            is_forecast & label_matches("status", metrics.SERVER_ERROR_PATTERN),
        ),
        "containers": (
            metrics.MEMORY_BYTES,
            label_matches("id", metrics.CONTAINER_ID_PATTERN),
        ),
        "host_links": (
            metrics.RECEIVED_BYTES,
            is_host & ~label_matches("interface", metrics.VIRTUAL_INTERFACE_PATTERN),
        ),
        "unnamed": (metrics.CPU_SECONDS, extract_label("name") == ""),
    }
    metric = F.col("metric")
    tags = [
        F.when((metric == metric_name) & condition, name)
        for name, (metric_name, condition) in selectors.items()
    ]
    is_selected_metric = metric.isin(
        [metric_name for metric_name, _ in selectors.values()]
    )
    filtered = samples.filter(is_selected_metric & F.col("value").isNotNull())
    return filtered.select(
        F.explode(F.array_compact(F.array(*tags))).alias("selector"),
        *SERIES_KEYS,
        "ts",
        "value",
    )


def target_health(samples: DataFrame, grid: Grid) -> DataFrame:
    """Return each target's health at each tick: 1 for up and 0 for down."""
    return instant_values(health_samples(samples), grid).drop("metric", "label_text")


def request_rates(samples: DataFrame, grid: Grid) -> DataFrame:
    """Compute requests per second for each series, with its `handler` and `status`."""
    return with_labels(
        rate(select_series(samples, metrics.REQUESTS), grid), "handler", "status"
    )


def bucket_rates(samples: DataFrame, grid: Grid) -> DataFrame:
    """Compute the rate of each latency bucket, with its `handler` and `bound`."""
    rates = rate(select_series(samples, metrics.LATENCY_BUCKETS), grid)
    return with_bucket_bound(with_labels(rates, "handler"))


def histogram_quantiles(samples: DataFrame, grid: Grid) -> DataFrame:
    """Compute latency quantiles per histogram and tick."""
    buckets = bucket_rates(samples, grid).withColumn("label_text", drop_label("le"))
    histograms = repartition_by_hour(buckets, LABELLED_TARGET_KEYS)
    return histogram_quantile(
        histograms, [*LABELLED_TARGET_KEYS, "hour", "tick"], QUANTILES
    ).drop("hour")


def mean_latency(samples: DataFrame, grid: Grid) -> DataFrame:
    """Compute mean latency in seconds per histogram and tick; NaN when there are no requests."""
    sum_rates = rate(select_series(samples, metrics.LATENCY_SUM), grid)
    count_rates = rate(select_series(samples, metrics.LATENCY_COUNT), grid)
    return divide_series(sum_rates, count_rates, LABELLED_TARGET_KEYS)


def recent_downtime(
    samples: DataFrame, grid: Grid, lookback: timedelta = DOWNTIME_LOOKBACK
) -> DataFrame:
    """For each target and tick, report whether it was down within `lookback`, and for how many ticks."""
    down_flags = compare_bool(
        target_health(samples, grid.extended_back(lookback)), "==", 0
    )
    counts = aggregate_over_time(
        down_flags,
        TARGET_KEYS,
        grid,
        lookback,
        down_ticks="sum(value)",
        seen_ticks="count(value)",
    )
    return counts.select(
        *TARGET_KEYS,
        "tick",
        (F.col("down_ticks") > 0).cast("int").alias("was_down"),
        F.col("down_ticks").cast("int"),
        F.col("seen_ticks").cast("int"),
    )
