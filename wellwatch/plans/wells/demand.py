"""Reports on request demand and outcomes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellwatch.functions.clock import utc_date
from wellwatch.functions.dates import count_days_inclusive
from wellwatch.operators.frames import union_all
from wellwatch.operators.spans import merge_spans

POPULAR_MIN_SHARE = 0.005


def unknown_wells(requests: DataFrame, validated_wells: DataFrame) -> DataFrame:
    """Find requested IDs that match no valid well, flagging those whose catalog record was quarantined.

    Requests are aggregated to one row per ID before the join to avoid skew from hot keys.
    """
    requested_ids = (
        requests.filter(F.col("id_well").isNotNull())
        .groupBy("id_well")
        .agg(
            F.count("*").alias("n_requests"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    catalog_ids = validated_wells.select(
        "id_well", F.col("reject_reason").isNull().alias("usable")
    )
    return (
        requested_ids.join(catalog_ids, "id_well", "left")
        .filter(~F.col("usable").eqNullSafe(True))
        .select(
            *requested_ids.columns, F.col("usable").isNotNull().alias("quarantined")
        )
    )


def popular_wells(
    requests: DataFrame, min_share: float = POPULAR_MIN_SHARE
) -> DataFrame:
    """Return exact counts for well IDs that appear in at least `min_share` of the rows with an ID.

    To bound memory, a fixed-size frequent-items sketch selects candidates with no false negatives, and
    only these are counted. The sketch holds hashes because an ID can be arbitrary user input.
    """
    hashed_requests = requests.filter(F.col("id_well").isNotNull()).withColumn(
        "key", F.xxhash64("id_well")
    )
    total_rows = hashed_requests.count()
    candidates = hashed_requests.freqItems(["key"], min_share / 2).first()[0]
    return (
        hashed_requests.filter(F.col("key").isin(candidates))
        .groupBy("id_well")
        .agg(
            F.count("*").alias("n_rows"),
            F.lit(total_rows).cast("bigint").alias("total_rows"),
        )
        .filter(F.col("n_rows") / F.col("total_rows") >= min_share)
    )


def outcome_report(validated_by_endpoint: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count and share of requests per UTC day, endpoint and status code."""
    outcomes = union_all(
        validated.select(
            utc_date("ts").alias("request_date"),
            F.lit(endpoint).alias("endpoint"),
            "status_code",
        )
        for endpoint, validated in validated_by_endpoint.items()
    )
    counts = outcomes.groupBy(*outcomes.columns).agg(F.count("*").alias("n_requests"))
    total_requests = F.sum("n_requests").over(
        Window.partitionBy("request_date", "endpoint")
    )
    return counts.withColumn("share", F.col("n_requests") / total_requests)


def range_coverage(accepted_requests: DataFrame) -> DataFrame:
    """Merge each well's requested date ranges into contiguous intervals, with request totals for each."""
    bound_cols = ("range_start", "range_end")
    ranges = (
        accepted_requests.withColumnsRenamed(
            {"start_date": "range_start", "end_date": "range_end"}
        )
        .groupBy("id_well", *bound_cols)
        .agg(F.count("*").alias("n_requests"), F.lit(1).alias("n_distinct_ranges"))
        .withColumn(
            "requested_days", F.col("n_requests") * count_days_inclusive(*bound_cols)
        )
    )
    sum_cols = ["n_requests", "n_distinct_ranges", "requested_days"]
    month = F.trunc("range_start", "month")
    return merge_spans(
        ranges, ["id_well"], bound_cols, slack=1, slice_by=month, sums=sum_cols
    )
