"""Reports on observed requests: traffic, latency, error budget and request rate anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellwatch.functions.clock import DAY, HOUR, MINUTE, floor_time, shift_time
from wellwatch.functions.text import choose
from wellwatch.operators.frames import repartition_for_compute, union_all
from wellwatch.operators.grid import explode_times
from wellwatch.operators.quantiles import exact_percentiles, histogram_quantile
from wellwatch.operators.timeline import Timeline
from wellwatch.plans.traffic import counters
from wellwatch.sources.workspace import materialize

ENDPOINT_KEY = ("job", "handler")
PERCENTILES = (50, 95, 99)
SLOWEST_REQUESTS_LIMIT = 10
ERROR_BUDGET = 0.05

# At this size a KLL sketch has a rank error below 0.15% with 99% confidence.
SKETCH_SIZE = 2048

# Scales the median absolute deviation (MAD) to estimate the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826
ANOMALY_SCORE_THRESHOLD = 3


def traffic_rollup(requests: DataFrame) -> DataFrame:
    """Aggregate requests, errors and durations by deployment, endpoint and hour, with all subtotals."""
    per_target = (
        _with_hour(requests)
        .groupBy(
            *ENDPOINT_KEY, "hour_start", F.struct("job", "instance").alias("target")
        )
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.col("status") == "4xx").alias("n_4xx"),
            F.count_if(F.col("status") == "5xx").alias("n_5xx"),
            F.sum("duration_s").alias("total_s"),
            F.max("duration_s").alias("max_s"),
        )
    )
    grains = {0b000: "hour", 0b001: "handler", 0b011: "job", 0b111: "all"}
    rolled_up = per_target.rollup(*ENDPOINT_KEY, "hour_start").agg(
        choose(F.grouping_id(), grains).alias("grain"),
        *[F.sum(name).alias(name) for name in ("n_requests", "n_4xx", "n_5xx")],
        F.count_distinct("target").alias("n_targets"),
        (F.sum("n_5xx") / F.sum("n_requests")).alias("error_share"),
        (F.sum("total_s") / F.sum("n_requests")).alias("mean_s"),
        F.max("max_s").alias("max_s"),
    )
    return rolled_up.select(
        "grain", *[name for name in rolled_up.columns if name != "grain"]
    )


def slowest_requests(
    requests: DataFrame, limit: int = SLOWEST_REQUESTS_LIMIT
) -> DataFrame:
    """Return the slowest requests per endpoint and hour.

    Spark applies a row-number limit within each task first, so a high-traffic hour is reduced to `limit`
    rows per task before the shuffle.
    """
    duration_window = Window.partitionBy(*ENDPOINT_KEY, "hour_start").orderBy(
        F.desc("duration_s"), "request_id"
    )
    ranked = _with_hour(requests).withColumn(
        "place", F.row_number().over(duration_window)
    )
    return ranked.filter(F.col("place") <= limit).select(
        *ENDPOINT_KEY,
        "hour_start",
        "place",
        "request_id",
        "instance",
        "ts",
        "status",
        "duration_s",
    )


def percentile_accuracy(requests: DataFrame) -> DataFrame:
    """Compare each endpoint's exact latency percentiles with its histogram estimates."""
    durations = materialize(requests.select(*ENDPOINT_KEY, "duration_s"))
    exact = exact_percentiles(durations, ENDPOINT_KEY, "duration_s", PERCENTILES)

    keys = [*ENDPOINT_KEY, "n_requests"]
    buckets = (
        counters.bucket_counts(durations, ENDPOINT_KEY)
        .withColumn("n_requests", F.col(counters.BUCKET_COLUMNS[-1]))
        .select(
            *keys,
            F.posexplode(F.array(*counters.BUCKET_COLUMNS)).alias("index", "value"),
        )
        .withColumn("bound", counters.bucket_bound(F.col("index")))
    )
    quantiles = {str(percent): percent / 100 for percent in PERCENTILES}
    estimated = (
        histogram_quantile(buckets, keys, quantiles)
        .unpivot(keys, list(quantiles), "pct", "bucket_s")
        .withColumn("pct", F.col("pct").cast("int"))
    )
    return estimated.join(exact, [*ENDPOINT_KEY, "pct"]).select(
        *ENDPOINT_KEY, "pct", "n_requests", F.col("value").alias("exact_s"), "bucket_s"
    )


def latency_sketches(requests: DataFrame) -> DataFrame:
    """Build a mergeable quantile sketch of request durations per endpoint and hour."""
    sketch = F.kll_sketch_agg_double("duration_s", SKETCH_SIZE)
    return (
        _with_hour(requests)
        .groupBy(*ENDPOINT_KEY, "hour_start")
        .agg(sketch.alias("sketch"))
    )


def percentiles_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches from any number of runs to estimate hourly and overall percentiles per endpoint."""
    merged = sketches.groupingSets(
        [[*ENDPOINT_KEY, "hour_start"], ENDPOINT_KEY], *ENDPOINT_KEY, "hour_start"
    ).agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    estimates = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(percent / 100)).alias(
            f"p{percent}"
        )
        for percent in PERCENTILES
    ]
    n_requests = F.kll_sketch_get_n_double("sketch").alias("n_requests")
    return merged.select(*ENDPOINT_KEY, "hour_start", n_requests, *estimates)


def error_budget_burn_rate(
    requests: DataFrame, budget: float = ERROR_BUDGET
) -> DataFrame:
    """Compute the burn rate (error rate divided by `budget`) for each deployment and minute with traffic.

    Rates cover the last five minutes, the last hour and all history to date. Each minute's request and
    error counts are exploded across the following hour, which avoids sorting by deployment.
    """
    running_totals = Timeline.by_time(["job"], "minute_start", DAY).running_sum(
        _aggregate_per_minute(requests),
        all_requests=F.col("n_requests"),
        all_errors=F.col("n_errors"),
    )
    minute_counts = running_totals.withColumnRenamed("minute_start", "counted")
    exploded = explode_times(
        minute_counts,
        "counted",
        shift_time("counted", HOUR - MINUTE),
        MINUTE,
        "minute_start",
    )

    def rolling_sum(col_name: str, window_minutes: int) -> Column:
        in_window = F.col("minute_start") < shift_time(
            "counted", window_minutes * MINUTE
        )
        return F.sum(F.when(in_window, F.col(col_name)))

    def burn_rate(errors_col: str, requests_col: str, window_minutes: int) -> Column:
        return (
            rolling_sum(errors_col, window_minutes)
            / rolling_sum(requests_col, window_minutes)
            / budget
        )

    return (
        exploded.groupBy("job", "minute_start")
        .agg(
            rolling_sum("n_requests", 1).alias("n_requests"),
            rolling_sum("n_errors", 1).alias("n_errors"),
            burn_rate("n_errors", "n_requests", 5).alias("burn_5m"),
            burn_rate("n_errors", "n_requests", 60).alias("burn_1h"),
            burn_rate("all_errors", "all_requests", 1).alias("burn_total"),
        )
        .filter(F.col("n_requests").isNotNull())
    )


def rate_anomalies(requests: DataFrame) -> DataFrame:
    """Score each minute's request count against the deployment's median, including minutes with no traffic.

    The median aggregate holds one counter per distinct value, and n requests produce fewer than sqrt(2n)
    distinct per-minute counts.
    """
    active_minutes = materialize(_aggregate_per_minute(requests).drop("n_errors"))
    minute_counts = (
        union_all(
            [
                active_minutes,
                _minute_spine(active_minutes).withColumn("n_requests", F.lit(0)),
            ]
        )
        .groupBy("job", "minute_start")
        .agg(F.sum("n_requests").alias("n_requests"))
    )
    deviation = F.col("n_requests") - F.col("baseline")
    frequencies = minute_counts.groupBy("job", "n_requests").agg(
        F.count("*").alias("n_minutes")
    )

    def weighted_median(value: Column) -> Column:
        return F.percentile(value, 0.5, F.col("n_minutes"))

    baselines = frequencies.groupBy("job").agg(
        weighted_median(F.col("n_requests")).alias("baseline")
    )
    baseline_stats = (
        frequencies.join(baselines, "job")
        .groupBy("job", "baseline")
        .agg(
            F.greatest(
                MAD_TO_SIGMA * weighted_median(F.abs(deviation)), F.lit(1.0)
            ).alias("spread")
        )
    )
    score = deviation / F.col("spread")
    anomaly_type = F.when(score > ANOMALY_SCORE_THRESHOLD, "burst").when(
        score < -ANOMALY_SCORE_THRESHOLD, "drop"
    )
    return minute_counts.join(baseline_stats, "job").withColumns(
        {"score": score, "verdict": anomaly_type.otherwise("normal")}
    )


def _with_hour(requests: DataFrame) -> DataFrame:
    return requests.withColumn("hour_start", floor_time("ts", HOUR))


def _aggregate_per_minute(requests: DataFrame) -> DataFrame:
    return requests.groupBy("job", floor_time("ts", MINUTE).alias("minute_start")).agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("status") == "5xx").alias("n_errors"),
    )


def _minute_spine(minute_counts: DataFrame) -> DataFrame:
    """Generate every minute from each deployment's first through its last, one day at a time."""
    time_ranges = minute_counts.groupBy("job").agg(
        F.min("minute_start").alias("first"), F.max("minute_start").alias("last")
    )
    days = repartition_for_compute(
        explode_times(time_ranges, "first", "last", DAY, "day"), "job", "day"
    )
    day_end = F.least("last", shift_time("day", DAY - MINUTE))
    return explode_times(days, "day", day_end, MINUTE, "minute_start").select(
        "job", "minute_start"
    )
