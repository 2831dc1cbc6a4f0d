"""Audits of series cardinality and histogram integrity."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellwatch.functions.clock import HOUR, floor_time
from wellwatch.functions.labels import drop_label
from wellwatch.functions.numbers import is_finite
from wellwatch.functions.text import choose
from wellwatch.operators.frames import union_all
from wellwatch.operators.series import SERIES_KEYS, TARGET_KEYS, select_series
from wellwatch.plans import metrics
from wellwatch.plans.samples.reading import LABELLED_TARGET_KEYS, with_bucket_bound
from wellwatch.plans.samples.store import canonicalize_labels

# With 2^14 registers a HyperLogLog sketch has a standard error of 0.8%, in at most 16 kB.
SKETCH_LG_CONFIG_K = 14


def series_cardinality(raw_samples: DataFrame) -> DataFrame:
    """Return the series count, distinct value count and most common value per deployment, metric and label."""
    non_empty_entries = F.filter("entries", lambda entry: entry.value != "")
    series = (
        raw_samples.select(
            "metric",
            *TARGET_KEYS,
            F.sort_array(F.map_entries("labels")).alias("entries"),
        )
        .distinct()
        .withColumn("entries", non_empty_entries)
        .distinct()
    )
    n_series = F.col("n_series")
    return (
        series.select(
            "job", "metric", F.inline("entries").alias("label_name", "label_value")
        )
        .groupBy("job", "metric", "label_name", "label_value")
        .agg(F.count("*").alias("n_series"))
        .groupBy("job", "metric", "label_name")
        .agg(
            F.sum(n_series).alias("n_series"),
            F.count("*").alias("n_values"),
            F.min(F.struct(-n_series, "label_value"))
            .getField("label_value")
            .alias("top_value"),
            F.max(n_series).alias("top_series"),
        )
    )


def series_sketches(raw_samples: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the series with non-null values, per deployment and hour."""
    sketch = F.hll_sketch_agg(F.xxhash64(*SERIES_KEYS), SKETCH_LG_CONFIG_K)
    return (
        canonicalize_labels(raw_samples.filter(F.col("value").isNotNull()))
        .groupBy("job", floor_time("ts", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
    )


def estimate_series_counts(sketches: DataFrame) -> DataFrame:
    """Estimate active series per hour, per deployment and overall by merging sketches from any runs."""
    merged = sketches.rollup("job", "hour_start").agg(
        choose(F.grouping_id(), {0b00: "hour", 0b01: "job", 0b11: "all"}).alias(
            "grain"
        ),
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_series"),
    )
    return merged.select("grain", "job", "hour_start", "n_rows", "n_series")


def find_invalid_histograms(samples: DataFrame) -> DataFrame:
    """Return the latency histogram snapshots that are incomplete or inconsistent."""
    snapshot_keys = ["ts", *LABELLED_TARGET_KEYS]
    finite_samples = samples.filter(is_finite("value"))
    buckets = with_bucket_bound(
        select_series(finite_samples, metrics.LATENCY_BUCKETS)
    ).withColumns(
        {
            "label_text": drop_label("le"),
            "within": F.when(F.col("bound").isNotNull(), F.col("value")),
        }
    )
    counts = select_series(finite_samples, metrics.LATENCY_COUNT).withColumnRenamed(
        "value", "declared"
    )

    previous_bucket_count = F.lag("within").over(
        Window.partitionBy(*snapshot_keys).orderBy("bound")
    )
    inf_bucket_count = F.max(F.when(F.col("bound") == math.inf, F.col("within")))
    declared_count = F.max("declared")
    violations = {
        "no_inf": inf_bucket_count.isNull(),
        "decreasing": F.count_if("falls") > 0,
        "no_count": declared_count.isNull(),
        "count_mismatch": F.coalesce(inf_bucket_count != declared_count, F.lit(False)),
    }
    return (
        union_all([buckets, counts])
        .repartition(*snapshot_keys)
        .groupBy(*snapshot_keys, "bound")
        .agg(F.sum("within").alias("within"), F.max("declared").alias("declared"))
        .withColumn("falls", F.col("within") < previous_bucket_count)
        .groupBy(*snapshot_keys)
        .agg(
            F.count("bound").cast("int").alias("n_bounds"),
            *[condition.alias(name) for name, condition in violations.items()],
        )
        .filter((F.col("n_bounds") > 0) & F.greatest(*violations))
        .select(*LABELLED_TARGET_KEYS, "ts", "n_bounds", *violations)
    )
