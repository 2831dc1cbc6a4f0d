"""Production forecasts for validated requests.

The decline starts on each request's start date, so values for the same well and day can differ between
requests. The well's active period is ignored, zero-production days are kept, and range length is unlimited.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.dates import count_days_inclusive
from wellwatch.functions.decline import DECIMALS, LinearDecline
from wellwatch.functions.numbers import fast_round
from wellwatch.operators.frames import repartition_for_compute
from wellwatch.operators.joins import lookup_join, size_aware_join
from wellwatch.sources.workspace import materialize

# Maps each forecast horizon to its first day index.
HORIZON_START_DAYS = {"week": 0, "month": 7, "longer": 30}


def daily_spine(
    ranges: DataFrame, start_col: str = "start_date", end_col: str = "end_date"
) -> DataFrame:
    """Explode each range into one row per `prod_date`; `day_index` is the offset from `start_date`."""
    start = F.datediff(start_col, "start_date")
    stop = F.datediff(end_col, "start_date")
    days = ranges.withColumn(
        "day_index", F.explode(F.when(start <= stop, F.sequence(start, stop)))
    )
    return days.withColumn("prod_date", F.date_add("start_date", "day_index"))


def forecast(accepted_requests: DataFrame) -> DataFrame:
    """Forecast production, returning one row per accepted request and day."""
    prod = LinearDecline.of_well().production(F.col("day_index"))
    return daily_spine(repartition_for_compute(accepted_requests, "request_id")).select(
        "request_id", "id_well", "prod_date", "day_index", prod.alias("prod")
    )


def forecast_documents(accepted_requests: DataFrame) -> DataFrame:
    """Build one document per accepted request, with its daily points in `data`, ordered by date.

    The points are generated as an array within the request's row, so they are never shuffled or sorted.
    """

    def build_point(day_index: Column) -> Column:
        return F.struct(
            F.date_add("start_date", day_index).cast("string").alias("date"),
            LinearDecline.of_well().production(day_index).alias("prod"),
        )

    points = F.transform(F.sequence(F.lit(0), _last_day_index()), build_point)
    return repartition_for_compute(accepted_requests, "request_id").select(
        "request_id", "id_well", points.alias("data")
    )


def with_volume(
    df: DataFrame, output_col: str, first_day: Column, last_day: Column
) -> DataFrame:
    """Add `output_col`: total production from `first_day` through `last_day`, or 0 if the range is reversed."""
    model = LinearDecline.of_well()
    start, end = model.producing_days(first_day, last_day)
    return (
        df.withColumns({"_start": start, "_end": end})
        .withColumn(output_col, model.volume(F.col("_start"), F.col("_end")))
        .drop("_start", "_end")
    )


def forecast_totals(accepted_requests: DataFrame) -> DataFrame:
    """Add each request's `n_days`, `total_prod` and `last_prod` without exploding it into daily rows."""
    return with_volume(
        accepted_requests, "total_prod", F.lit(0), _last_day_index()
    ).withColumns(
        {
            "n_days": _last_day_index() + 1,
            "last_prod": LinearDecline.of_well().production(_last_day_index()),
        }
    )


def forecasts_outside_activity(accepted_requests: DataFrame) -> DataFrame:
    """Find requests with days outside the well's active period, and the production forecast for those days."""
    opening_day = F.greatest(F.datediff("active_from", "start_date"), F.lit(0))
    closing_day = F.coalesce(F.datediff("active_to", "start_date"), _last_day_index())
    n_days = count_days_inclusive("start_date", "end_date")
    bounded = accepted_requests.withColumns(
        {
            "n_days": n_days,
            "days_early": F.least(opening_day, n_days),
            "first_day_late": F.least(F.greatest(closing_day + 1, opening_day), n_days),
        }
    )
    days_early = F.col("days_early")
    first_day_late = F.col("first_day_late")
    volumes = with_volume(bounded, "early_prod", F.lit(0), days_early - 1)
    volumes = with_volume(volumes, "late_prod", first_day_late, _last_day_index())
    first_inactive_day = F.when(days_early > 0, 0).otherwise(first_day_late)
    return volumes.select(
        "request_id",
        "id_well",
        "n_days",
        (days_early + F.col("n_days") - first_day_late).alias("inactive_days"),
        F.date_add("start_date", first_inactive_day).alias("first_inactive"),
        fast_round(F.col("early_prod") + F.col("late_prod"), DECIMALS).alias(
            "inactive_prod"
        ),
    ).filter(F.col("inactive_days") > 0)


def backtest(accepted_requests: DataFrame, metered_production: DataFrame) -> DataFrame:
    """Compute forecast error against metered production, by well and horizon.

    Identical requests are exploded once and weighted by their count, and only over the well's metered
    date range. The daily join key includes the date, which spreads a popular well across partitions.
    """
    actuals = materialize(
        metered_production.select("id_well", "prod_date", F.col("prod").alias("actual"))
    )
    coverage = actuals.groupBy("id_well").agg(
        F.min("prod_date").alias("first"), F.max("prod_date").alias("last")
    )
    ranges = (
        lookup_join(accepted_requests, coverage, ["id_well"])
        .withColumns(
            {
                "first": F.greatest("first", "start_date"),
                "last": F.least("last", "end_date"),
            }
        )
        .groupBy("id_well", "base_prod", "daily_decline", "start_date", "first", "last")
        .agg(F.count("*").alias("weight"))
    )
    days = daily_spine(
        repartition_for_compute(ranges, "id_well", "start_date", "last"),
        "first",
        "last",
    )

    horizon = F.lit(None)
    for name, first_day in HORIZON_START_DAYS.items():
        horizon = F.when(F.col("day_index") >= first_day, name).otherwise(horizon)
    prod = LinearDecline.of_well().production(F.col("day_index"))
    weight = F.col("weight")
    error = prod - F.col("actual")
    return (
        size_aware_join(days, actuals, ["id_well", "prod_date"])
        .groupBy("id_well", horizon.alias("horizon"))
        .agg(
            F.sum(weight).alias("n_points"),
            F.sum(weight * prod).alias("forecast_total"),
            F.sum(weight * F.col("actual")).alias("actual_total"),
            (F.sum(weight * F.abs(error)) / F.sum(weight)).alias("mae"),
            F.sqrt(F.sum(weight * error * error) / F.sum(weight)).alias("rmse"),
        )
    )


def _last_day_index() -> Column:
    return F.datediff("end_date", "start_date")
