"""Detection of shut-in periods and catalog drift from metered production."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.dates import count_days_inclusive
from wellwatch.operators.timeline import Timeline

# A catalog decline has drifted if its difference from the fitted decline exceeds all three thresholds:
# a fraction of the fitted decline, a multiple of the fit's standard error, and the catalog's precision.
DRIFT_RELATIVE_THRESHOLD = 0.25
DRIFT_STANDARD_ERRORS = 3
DRIFT_ABSOLUTE_THRESHOLD = 0.01


def shut_in_periods(valid_readings: DataFrame) -> DataFrame:
    """Find each run of zero readings between two producing days and estimate its deferred production.

    Days without a valid reading do not end a run. Deferred production per day is the lower of the two
    adjacent readings, so that an adjacent meter spike does not inflate the estimate.
    """
    timeline = Timeline.by_date(["id_well"], "prod_date")
    is_producing = F.col("prod") > 0
    prod = F.when(is_producing, F.col("prod"))
    prod_date = F.when(is_producing, F.col("prod_date"))
    with_neighbours = timeline.following(
        timeline.previous(valid_readings, before=prod), after=prod, resumed_on=prod_date
    )
    return (
        with_neighbours.filter(~is_producing)
        .groupBy("id_well", "resumed_on", F.least("before", "after").alias("usual"))
        .agg(
            F.min("prod_date").alias("first_date"),
            F.max("prod_date").alias("last_date"),
        )
        .withColumn("n_days", count_days_inclusive("first_date", "last_date"))
        .withColumn("deferred_prod", F.col("n_days") * F.col("usual"))
        .select(
            "id_well",
            "first_date",
            "last_date",
            "n_days",
            "resumed_on",
            "deferred_prod",
        )
    )


def catalog_drift(catalog: DataFrame, decline_fits: DataFrame) -> DataFrame:
    """Compare each metered well's catalog decline with its fitted decline.

    `verdict` is `optimistic` if the well declines significantly faster than forecast,
    `pessimistic` if significantly slower, and `in_line` otherwise.
    """
    fitted = decline_fits.selectExpr(
        "id_well", "n_days", "daily_decline AS fitted_decline", "standard_error"
    )
    drift = F.col("fitted_decline") - F.col("daily_decline")
    tolerance = F.greatest(
        DRIFT_RELATIVE_THRESHOLD * F.abs("fitted_decline"),
        DRIFT_STANDARD_ERRORS * F.col("standard_error"),
        F.lit(DRIFT_ABSOLUTE_THRESHOLD),
    )
    verdict = F.when(drift > tolerance, "optimistic").when(
        drift < -tolerance, "pessimistic"
    )
    joined = catalog.select("id_well", "daily_decline").join(fitted, "id_well")
    return joined.withColumn("verdict", verdict.otherwise("in_line"))
