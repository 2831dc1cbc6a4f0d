"""Jobs that publish the well catalog and process API requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellwatch.operators.frames import union_all
from wellwatch.plans.wells import activity, answers, catalog, readings, requests
from wellwatch.plans.wells.queries import read_catalog, read_requests
from wellwatch.sources.inputs import DEFAULT_NUM_BATCHES, read_input, split_into_batches
from wellwatch.sources.merged import UpsertTable, with_bucket
from wellwatch.sources.tables import Table
from wellwatch.sources.workspace import materialize, resolve_output_dir


def load_well_catalog(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse and validate the raw catalog, publish the valid wells and quarantine the rest.

    Writes `catalog` and `rejected_wells` (raw values plus reject reason). Returns their typed union.
    """
    output = resolve_output_dir(spark, output)
    raw_df = read_input(spark, source, "wells")
    valid_df = Table(f"{output}/catalog", sort_by=["id_well"]).replace(
        catalog.well_catalog(raw_df)
    )
    rejected_df = catalog.validate_wells(raw_df).filter(
        F.col("reject_reason").isNotNull()
    )
    quarantined_df = Table(f"{output}/rejected_wells").replace(rejected_df)
    return union_all([valid_df, catalog.with_parsed_dates(quarantined_df)])


def answer_well_requests(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate active-well requests and list the wells active on each requested date.

    Writes `well_responses`, `rejected_well_requests` and `well_lists`. `well_lists` stores one list
    per distinct date, regardless of how often it was requested. Returns the responses.
    """
    output = resolve_output_dir(spark, output)
    requests_df = read_requests(spark, source, "well_requests")
    validated_df = materialize(requests.validate_well_requests(requests_df))
    well_lists_df = activity.active_wells_by_date(
        validated_df, read_catalog(spark, source)
    ).drop("n_requests")
    well_lists_df = Table(
        f"{output}/well_lists", sort_by=["query_date", "id_well"]
    ).replace(well_lists_df)
    rejected_df = validated_df.filter(~requests.is_accepted()).drop("query_date")
    Table(f"{output}/rejected_well_requests").replace(rejected_df)
    return Table(f"{output}/well_responses").replace(
        activity.well_responses(validated_df, well_lists_df)
    )


def answer_forecast_requests(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate the forecast requests and write a JSON document for each accepted one.

    Writes `forecasts` and `rejected_forecast_requests`, then reads them back as one response per request.
    """
    output = resolve_output_dir(spark, output)
    requests_df = read_requests(spark, source, "forecast_requests")
    documents_df, rejected_df = answers.split_responses(
        requests_df, read_catalog(spark, source)
    )
    return answers.combine_responses(
        Table(f"{output}/forecasts", file_format="json").replace(documents_df),
        Table(f"{output}/rejected_forecast_requests").replace(rejected_df),
    )


def merge_well_updates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    loads: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Apply the change feed of upserts and deletes to the persisted catalog and return non-deleted wells.

    Writes `current_catalog` and `rejected_well_updates`. A deleted well is kept as a tombstone row
    flagged `deleted`, so that an older, late-arriving upsert cannot restore it. Small changes are buffered
    in `current_catalog_corrections`, so read the table through `catalog.catalog_store`.
    """
    output = resolve_output_dir(spark, output)
    store = catalog.catalog_store(output)
    quarantine = UpsertTable(
        Table(f"{output}/rejected_well_updates", ["reject_reason"]), ["update_id"]
    )

    updates_df = read_input(spark, source, "well_updates")
    quarantine.merge(
        catalog.validate_updates(updates_df).filter(F.col("reject_reason").isNotNull())
    )
    first_batch, *later_batches = [
        catalog.update_entries(df) for df in split_into_batches(updates_df, loads)
    ]
    first_batch = catalog.initial_entries(read_catalog(spark, source)).unionByName(
        first_batch
    )
    entries_df = store.merge_all(
        [
            with_bucket(df, store.table, store.key)
            for df in (first_batch, *later_batches)
        ]
    )
    return entries_df.filter(~F.col("deleted")).select(
        "id_well", *catalog.RECORD_COLUMNS, "update_id"
    )


def well_catalog_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write `catalog_history`: every version of each well with its validity period (SCD Type 2)."""
    updates_df = read_input(spark, source, "well_updates")
    history_df = catalog.catalog_history(
        catalog.effective_entries(read_catalog(spark, source), updates_df)
    )
    table = Table(
        f"{resolve_output_dir(spark, output)}/catalog_history",
        sort_by=["id_well", "valid_from"],
    )
    return table.replace(history_df)


def merge_well_readings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    loads: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert metered production into `readings`, which keeps the latest reading per well and day.

    Small changes are buffered in `readings_corrections`, so read the table through `readings.reading_store`.
    """
    store = readings.reading_store(resolve_output_dir(spark, output))
    readings_df = readings.with_quality(read_input(spark, source, "well_readings"))
    with_month_df = readings_df.withColumn("month", F.trunc("prod_date", "month"))
    bucketed_df = with_bucket(with_month_df, store.table, ["id_well"])
    return store.merge_all(split_into_batches(bucketed_df, loads)).drop(
        "month", "bucket"
    )
