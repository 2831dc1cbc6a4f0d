"""The well catalog: record validation and version history built from a change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.dates import parse_date
from wellwatch.functions.numbers import is_finite
from wellwatch.operators.frames import max_row_per_key
from wellwatch.operators.timeline import Timeline
from wellwatch.sources.merged import MergeOnReadTable
from wellwatch.sources.tables import Table

RECORD_COLUMNS = ("name", "active_from", "active_to", "base_prod", "daily_decline")


def validate_wells(raw_wells: DataFrame) -> DataFrame:
    """Add `reject_reason` to raw records: the name of the first invalid column, or null if valid."""
    return raw_wells.withColumn("reject_reason", _record_reject_reason())


def validate_updates(updates: DataFrame) -> DataFrame:
    """Add `reject_reason` to raw updates. It is null for deletes and for upserts of a valid record."""
    op = F.col("op")
    reason = F.when(op == "upsert", _record_reject_reason()).when(op != "delete", "op")
    return updates.withColumn("reject_reason", reason)


def with_parsed_dates(df: DataFrame) -> DataFrame:
    """Parse `active_from` and `active_to` as dates. Open-ended or invalid bounds become null."""
    return df.withColumns(
        {name: parse_date(F.col(name)) for name in ("active_from", "active_to")}
    )


def well_catalog(raw_wells: DataFrame) -> DataFrame:
    """Return the valid wells of a raw catalog, with parsed dates."""
    return _parse_valid_records(validate_wells(raw_wells)).select(
        "id_well", *RECORD_COLUMNS
    )


def initial_entries(catalog: DataFrame) -> DataFrame:
    """Convert a parsed catalog to initial entries, whose null `ts` orders them before every update."""
    return catalog.select(
        "id_well",
        F.lit(None).cast("timestamp").alias("ts"),
        F.lit(None).cast("bigint").alias("update_id"),
        F.lit(False).alias("deleted"),
        *RECORD_COLUMNS,
    )


def update_entries(updates: DataFrame) -> DataFrame:
    """Convert valid updates to catalog entries. Deletes become tombstones with null record columns."""
    is_delete = F.col("op") == "delete"
    record_cols = [
        F.when(~is_delete, F.col(name)).alias(name) for name in RECORD_COLUMNS
    ]
    return _parse_valid_records(validate_updates(updates)).select(
        "id_well", "ts", "update_id", is_delete.alias("deleted"), *record_cols
    )


def effective_entries(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the initial and update entries, keeping the highest `update_id` per well and timestamp."""
    entries = initial_entries(catalog).unionByName(update_entries(updates))
    return max_row_per_key(entries, ["id_well", "ts"], ["update_id"])


def catalog_history(entries: DataFrame) -> DataFrame:
    """Build each well's SCD Type 2 history, with `valid_from` inclusive and `valid_to` exclusive."""
    return (
        Timeline.by_time(["id_well"])
        .following(entries, valid_to=F.col("ts"))
        .filter(~F.col("deleted"))
        .select(
            "id_well",
            "update_id",
            F.col("ts").alias("valid_from"),
            "valid_to",
            *RECORD_COLUMNS,
        )
    )


def catalog_store(output: str) -> MergeOnReadTable:
    """Define the persistent catalog table under `output`, which holds each well's latest entry."""
    table = Table(f"{output}/current_catalog", ["bucket"], ["id_well"])
    return MergeOnReadTable(table, key=["id_well"], precedence=["ts", "update_id"])


def _record_reject_reason() -> Column:
    active_to = F.col("active_to")
    return (
        F.when(parse_date(F.col("active_from")).isNull(), "active_from")
        .when((active_to != "") & parse_date(active_to).isNull(), "active_to")
        .when(~is_finite("base_prod"), "base_prod")
        .when(~is_finite("daily_decline"), "daily_decline")
    )


def _parse_valid_records(validated: DataFrame) -> DataFrame:
    return with_parsed_dates(validated.filter(F.col("reject_reason").isNull()))
