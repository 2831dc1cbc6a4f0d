"""Metered daily production, including corrections and late-arriving readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.numbers import is_finite
from wellwatch.operators.frames import max_row_per_key
from wellwatch.sources.merged import MergeOnReadTable
from wellwatch.sources.tables import Table

READING_KEY = ("id_well", "prod_date")

# Keep the most recently received reading, even if its value is null. Break ties by the highest value.
READING_PRECEDENCE = ("received_at", "prod")


def with_quality(readings_df: DataFrame) -> DataFrame:
    """Add `quality`: `producing` if finite and positive, `shut_in` if zero, otherwise `faulty`."""
    prod = F.col("prod")
    quality = F.when(is_finite(prod) & (prod > 0), "producing").when(
        prod == 0, "shut_in"
    )
    return readings_df.withColumn("quality", quality.otherwise("faulty"))


def current_readings(readings_df: DataFrame) -> DataFrame:
    """Return the latest reading for each well and day, with its quality."""
    return with_quality(max_row_per_key(readings_df, READING_KEY, READING_PRECEDENCE))


def valid_readings(readings_df: DataFrame) -> DataFrame:
    """Return the current readings that are not faulty, including shut-in days."""
    return current_readings(readings_df).filter(F.col("quality") != "faulty")


def producing_readings(readings_df: DataFrame) -> DataFrame:
    """Return the current readings for the days on which a well produced."""
    return current_readings(readings_df).filter(F.col("quality") == "producing")


def reading_store(output: str) -> MergeOnReadTable:
    """Return the merge-on-read table of current readings in an output directory."""
    table = Table(f"{output}/readings", ["month", "bucket"], READING_KEY)
    return MergeOnReadTable(table, READING_KEY, READING_PRECEDENCE)
