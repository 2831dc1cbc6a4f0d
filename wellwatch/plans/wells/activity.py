"""Well activity by date. Active periods include both bounds, and a null end date means open-ended."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.dates import date_literal
from wellwatch.operators.frames import repartition_for_compute, union_all
from wellwatch.operators.joins import lookup_join
from wellwatch.operators.timeline import Timeline
from wellwatch.plans.wells.requests import is_accepted
from wellwatch.sources.workspace import materialize


def is_active(day: Column) -> Column:
    """Return whether the well is active on `day`."""
    return day.between(F.col("active_from"), _last_active_day())


def active_wells(catalog: DataFrame, day: date) -> DataFrame:
    """Return the ID and name of each well active on `day`."""
    return catalog.filter(is_active(date_literal(day))).select("id_well", "name")


def active_wells_by_date(
    validated_requests: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the active wells for each accepted `query_date`, with that date's `n_requests`.

    The range join is rewritten as an equi-join on year. Each well is exploded only over the requested
    years, which the calendar limits to fewer than 10,000.
    """
    query_dates = materialize(
        validated_requests.filter(is_accepted())
        .groupBy("query_date")
        .agg(F.count("*").alias("n_requests"))
        .withColumn("year", F.year("query_date"))
    )
    requested_years = F.lit(query_dates.select(F.collect_set("year")).first()[0]).cast(
        "array<int>"
    )
    first_year = F.year("active_from")
    last_year = F.year(_last_active_day())
    active_years = F.filter(
        requested_years, lambda year: year.between(first_year, last_year)
    )
    well_years = repartition_for_compute(catalog, "id_well").withColumn(
        "year", F.explode(active_years)
    )
    return (
        lookup_join(well_years, query_dates, ["year"])
        .filter(is_active(F.col("query_date")))
        .select("query_date", "id_well", "name", "n_requests")
    )


def well_responses(
    validated_requests: DataFrame, wells_by_date: DataFrame
) -> DataFrame:
    """Build one response per request with its status, well count, and lowest and highest well ID."""
    date_summaries = wells_by_date.groupBy("query_date").agg(
        F.count("*").alias("n_wells"),
        F.min("id_well").alias("first_well"),
        F.max("id_well").alias("last_well"),
    )
    n_wells = F.when(is_accepted(), F.coalesce("n_wells", F.lit(0))).alias("n_wells")
    return lookup_join(
        validated_requests, materialize(date_summaries), ["query_date"], "left"
    ).select(
        "request_id",
        "status_code",
        "detail",
        "query_date",
        n_wells,
        "first_well",
        "last_well",
    )


def active_well_counts(catalog: DataFrame) -> DataFrame:
    """Count opened, closed and active wells for each date on which a well opens or closes."""
    ever_active = catalog.filter(is_active(F.col("active_from")))
    changes = union_all(
        ever_active.select(
            F.col(date_col).alias("change_date"), F.lit(is_opening).alias("opens")
        )
        for date_col, is_opening in (("active_from", True), ("active_to", False))
    )
    daily_changes = (
        changes.filter(F.col("change_date").isNotNull())
        .groupBy("change_date")
        .agg(
            F.count_if("opens").alias("n_opened"),
            F.count_if(~F.col("opens")).alias("n_closed"),
        )
    )
    running_totals = Timeline.by_date([], "change_date").running_sum(
        daily_changes, still_open=F.col("n_opened") - F.col("n_closed")
    )
    n_active = F.col("still_open") + F.col("n_closed")
    return running_totals.select(
        "change_date", "n_opened", "n_closed", n_active.alias("n_active")
    )


def _last_active_day() -> Column:
    return F.coalesce("active_to", date_literal(date.max))
