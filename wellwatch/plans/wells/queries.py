"""Read-only queries over the wells and requests in an input directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wellwatch.plans.wells import (
    activity,
    catalog,
    demand,
    forecasts,
    outlook,
    readings,
    requests,
)
from wellwatch.sources.inputs import read_input

PLANNING_START = date(2026, 3, 15)
PLANNING_END = date(2036, 3, 14)


def read_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Read the valid wells with typed columns."""
    return catalog.well_catalog(read_input(spark, source, "wells"))


def read_requests(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a request table, deduplicated by `request_id`."""
    return requests.deduplicate_requests(read_input(spark, source, table_name))


def active_wells(
    spark: SparkSession, source: str, day: date = PLANNING_START
) -> DataFrame:
    """Return the wells that are active on the given day."""
    return activity.active_wells(read_catalog(spark, source), day)


def active_wells_by_date(spark: SparkSession, source: str) -> DataFrame:
    """Join each requested date to the wells that are active on that date."""
    return activity.active_wells_by_date(
        _validated_well_requests(spark, source), read_catalog(spark, source)
    )


def active_well_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count active wells, openings and closings over the catalog's full history."""
    return activity.active_well_counts(read_catalog(spark, source))


def validate_well_requests(spark: SparkSession, source: str) -> DataFrame:
    """Return the status code and message of each active-well request."""
    return _validated_well_requests(spark, source).select(
        "request_id", "status_code", "detail", "query_date"
    )


def validate_forecast_requests(spark: SparkSession, source: str) -> DataFrame:
    """Return the status code and message of each forecast request, based on the first failing rule."""
    return _validated_forecast_requests(spark, source).select(
        "request_id", "id_well", "status_code", "detail", "start_date", "end_date"
    )


def daily_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Return forecast production with one row per accepted request and day."""
    return forecasts.forecast(_accepted_forecast_requests(spark, source))


def forecast_as_of_request(spark: SparkSession, source: str) -> DataFrame:
    """Compute each forecast's totals using the catalog version in effect at request time."""
    updates_df = read_input(spark, source, "well_updates")
    entries_df = catalog.effective_entries(read_catalog(spark, source), updates_df)
    requests_df = read_requests(spark, source, "forecast_requests")
    return forecasts.forecast_totals(
        requests.accepted_as_of_request(requests_df, entries_df)
    ).select("request_id", "id_well", "update_id", "n_days", "total_prod", "last_prod")


def forecast_outside_activity(spark: SparkSession, source: str) -> DataFrame:
    """Find forecasts that predict production outside the well's active period."""
    return forecasts.forecasts_outside_activity(
        _accepted_forecast_requests(spark, source)
    )


def forecast_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Compute the error of served forecasts against metered production, by well and horizon."""
    actuals_df = readings.valid_readings(read_input(spark, source, "well_readings"))
    return forecasts.backtest(_accepted_forecast_requests(spark, source), actuals_df)


def field_production_outlook(
    spark: SparkSession,
    source: str,
    first_day: date = PLANNING_START,
    last_day: date = PLANNING_END,
) -> DataFrame:
    """Forecast daily production for the whole catalog, counting only the wells active on each day."""
    return outlook.field_outlook(read_catalog(spark, source), first_day, last_day)


def well_depletion(spark: SparkSession, source: str) -> DataFrame:
    """Compute each well's days to depletion and remaining volume."""
    return outlook.well_depletion(read_catalog(spark, source))


def unknown_wells(spark: SparkSession, source: str) -> DataFrame:
    """Find requested well ids that have no valid catalog record."""
    validated_wells_df = catalog.validate_wells(read_input(spark, source, "wells"))
    return demand.unknown_wells(
        read_requests(spark, source, "forecast_requests"), validated_wells_df
    )


def approx_popular_wells(spark: SparkSession, source: str) -> DataFrame:
    """Find the well ids with a large share of forecast traffic (heavy hitters) in bounded memory."""
    return demand.popular_wells(read_input(spark, source, "forecast_requests"))


def request_outcome_report(spark: SparkSession, source: str) -> DataFrame:
    """Count accepted and rejected requests by day, endpoint and status code."""
    return demand.outcome_report(
        {
            "wells": _validated_well_requests(spark, source),
            "forecast": _validated_forecast_requests(spark, source),
        }
    )


def requested_range_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return the contiguous date ranges requested for each well and how much the requests overlap."""
    return demand.range_coverage(_accepted_forecast_requests(spark, source))


def _validated_well_requests(spark: SparkSession, source: str) -> DataFrame:
    return requests.validate_well_requests(
        read_requests(spark, source, "well_requests")
    )


def _validated_forecast_requests(spark: SparkSession, source: str) -> DataFrame:
    requests_df = read_requests(spark, source, "forecast_requests")
    return requests.validate_forecast_requests(requests_df, read_catalog(spark, source))


def _accepted_forecast_requests(spark: SparkSession, source: str) -> DataFrame:
    requests_df = read_requests(spark, source, "forecast_requests")
    return requests.accepted_forecast_requests(requests_df, read_catalog(spark, source))
