"""Catalog-wide production projections, independent of API requests."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.dates import date_literal
from wellwatch.functions.decline import DECIMALS, DECIMAL_SCALE, LinearDecline
from wellwatch.functions.numbers import fast_round
from wellwatch.operators.frames import repartition_for_compute, union_all
from wellwatch.operators.timeline import DAYS_PER_SLICE, Timeline
from wellwatch.plans.wells.forecasts import with_volume
from wellwatch.sources.workspace import materialize

DAYS_PER_YEAR = 365

# Below this magnitude, a parameter scaled to whole hundredths is exactly representable as a double.
_EXACT_SUM_LIMIT = 1e12
_EXACT_SUM_TYPE = "decimal(18,0)"


def well_depletion(catalog_df: DataFrame) -> DataFrame:
    """Compute each well's days to depletion, remaining volume and first-year volume."""
    depletion_day = F.col("dry_day")
    wells = catalog_df.withColumn("dry_day", LinearDecline.of_well().dry_day())
    wells = with_volume(wells, "until_dry", F.lit(0), depletion_day - 1)
    wells = with_volume(wells, "first_year_volume", F.lit(0), F.lit(DAYS_PER_YEAR - 1))
    return wells.select(
        "id_well",
        depletion_day.try_cast("bigint").alias("days_to_zero"),
        F.when(depletion_day.isNotNull(), F.col("until_dry")).alias("remaining_volume"),
        "first_year_volume",
    )


def field_outlook(catalog_df: DataFrame, start: date, end: date) -> DataFrame:
    """Compute daily active and producing well counts and total production from `start` to `end`.

    A sum of linear functions is linear, so each well adds its base and decline to running totals on
    its first producing day and subtracts them after its last. With its activity events, that takes four
    rows per well instead of one per day. Only wells whose rounded production is nonlinear are exploded by day.
    """
    if start > end:
        raise ValueError("start must not be after end")
    start_date = date_literal(start)
    end_offset = (end - start).days
    wells = catalog_df.withColumns(
        {
            "first": F.greatest(F.datediff("active_from", start_date), F.lit(0)),
            "last": F.least(F.datediff("active_to", start_date), F.lit(end_offset)),
        }
    ).filter(F.col("first") <= F.col("last"))

    model = LinearDecline.of_well()
    first_day, last_day = model.producing_days(F.col("first"), F.col("last"))
    producing_df = wells.withColumns({"first": first_day, "last": last_day}).filter(
        "first <= last"
    )
    is_linear = model.has_even_steps() & (
        F.abs(model.base) + F.abs(model.decline) < _EXACT_SUM_LIMIT
    )
    coefficients = {
        name: F.when(is_linear, F.rint(parameter * DECIMAL_SCALE)).cast(_EXACT_SUM_TYPE)
        for name, parameter in (("base", model.base), ("decline", model.decline))
    }
    contributions_df = union_all(
        [
            catalog_df.sparkSession.range(end_offset + 1).select(
                F.col("id").cast("int").alias("day")
            ),
            _to_delta_events(wells, active_wells=F.lit(1)),
            _to_delta_events(producing_df, producing_wells=F.lit(1), **coefficients),
            _expand_daily_production(producing_df.filter(~is_linear), model),
        ]
    )

    cumulative_columns = ("active_wells", "producing_wells", *coefficients)
    daily_df = materialize(
        contributions_df.filter(F.col("day") <= end_offset)
        .groupBy("day")
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in (*cumulative_columns, "prod")
            ]
        )
    )
    timeline = Timeline([], F.col("day"), DAYS_PER_SLICE)
    linear_prod = (F.col("base") - F.col("day") * F.col("decline")).cast(
        "double"
    ) / DECIMAL_SCALE
    return timeline.running_sum(
        daily_df, **{name: F.col(name) for name in cumulative_columns}
    ).select(
        F.date_add(start_date, "day").alias("prod_date"),
        "active_wells",
        "producing_wells",
        fast_round(linear_prod + F.col("prod"), DECIMALS).alias("total_prod"),
    )


def _to_delta_events(wells: DataFrame, **measures: Column) -> DataFrame:
    """Emit each measure as a positive delta on a well's `first` day and a negative one on `last` + 1."""
    is_start = F.col("enters")
    day = F.when(is_start, F.col("first")).otherwise(F.col("last") + 1).cast("int")
    deltas = [
        F.when(is_start, value).otherwise(-value).alias(name)
        for name, value in measures.items()
    ]
    return wells.withColumn("enters", F.explode(F.lit([True, False]))).select(
        day.alias("day"), *deltas
    )


def _expand_daily_production(wells: DataFrame, model: LinearDecline) -> DataFrame:
    days = F.sequence(F.col("first").cast("int"), F.col("last").cast("int"))
    exploded_df = repartition_for_compute(wells, "id_well").withColumn(
        "day", F.explode(days)
    )
    return exploded_df.select("day", model.production(F.col("day")).alias("prod"))
