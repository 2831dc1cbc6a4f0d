"""Container capacity reports: lifetime resource usage and memory trends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.clock import HOUR, elapsed_time, timestamp_literal
from wellwatch.functions.numbers import is_finite
from wellwatch.operators.frames import union_all
from wellwatch.operators.grid import Grid
from wellwatch.operators.quantiles import exact_percentiles
from wellwatch.operators.series import TARGET_KEYS, repartition_by_hour
from wellwatch.operators.vectors import annotate, sum_by
from wellwatch.plans import metrics
from wellwatch.plans.dashboard import panels
from wellwatch.plans.samples import reading
from wellwatch.sources.workspace import materialize

CONTAINER_KEYS = (*TARGET_KEYS, "short_id")
RESOURCE_PANELS = {"cpu": panels.container_cpu, "memory": panels.container_memory}
SIZING_PERCENTILE = 95
MIN_TREND_SAMPLES = 20


def container_usage(samples: DataFrame, grid: Grid) -> DataFrame:
    """Sum usage across series per container, `resource` and tick."""
    usage = union_all(
        annotate(panel(samples, grid), resource=name)
        for name, panel in RESOURCE_PANELS.items()
    )
    partitioned = repartition_by_hour(usage.filter(is_finite("value")), CONTAINER_KEYS)
    return sum_by(partitioned, *CONTAINER_KEYS, "resource", "hour").drop("hour")


def container_sizing(samples: DataFrame, grid: Grid) -> DataFrame:
    """Compute the mean, 95th percentile and peak of each container's CPU and memory usage."""
    usage = materialize(container_usage(samples, grid))
    percentiles = exact_percentiles(
        usage, [*CONTAINER_KEYS, "resource"], "value", [SIZING_PERCENTILE]
    )
    statistics = {
        "mean": (F.avg, "value"),
        "p95": (F.max, "percentile"),
        "max": (F.max, "value"),
    }
    agg_exprs = [
        agg_fn(F.when(F.col("resource") == resource, F.col(column))).alias(
            f"{resource}_{name}"
        )
        for resource in RESOURCE_PANELS
        for name, (agg_fn, column) in statistics.items()
    ]
    return (
        union_all([usage, percentiles.withColumnRenamed("value", "percentile")])
        .groupBy(*CONTAINER_KEYS)
        .agg(
            F.min("tick").alias("first_tick"),
            F.max("tick").alias("last_tick"),
            *agg_exprs,
        )
    )


def memory_trend(samples: DataFrame, grid: Grid) -> DataFrame:
    """Fit a least-squares line to each container's memory usage and project it one hour ahead."""
    memory = reading.container_samples(samples, metrics.MEMORY_BYTES).filter(
        is_finite("value")
    )
    # Measure hours relative to the end of the data, because hours since the epoch would lose precision.
    hour_offset = elapsed_time(timestamp_literal(grid.end), "ts", HOUR)
    slope = F.regr_slope("value", hour_offset)
    trends = memory.groupBy(*reading.LABELLED_TARGET_KEYS).agg(
        F.count("*").alias("n_samples"),
        F.max("ts").alias("last_ts"),
        slope.alias("bytes_per_hour"),
        (F.avg("value") + slope * (F.max(hour_offset) + 1 - F.avg(hour_offset))).alias(
            "projected_bytes"
        ),
    )
    return reading.with_short_id(
        trends.filter(F.col("n_samples") >= MIN_TREND_SAMPLES)
    ).select(
        *reading.LABELLED_TARGET_KEYS,
        "short_id",
        "n_samples",
        "last_ts",
        "bytes_per_hour",
        "projected_bytes",
    )
