"""Raw input tables, each stored under an input directory as a file or directory named `<name>.parquet`."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellwatch.functions.clock import (
    MINUTE,
    from_epoch_micros,
    shift_time,
    timestamp_literal,
)

ALLOWED_LATENESS = MINUTE
DEFAULT_NUM_BATCHES = 3

_TIMESTAMP_FIELDS = "ts timestamp, received_at timestamp"
_WELL_FIELDS = (
    "id_well string, name string, active_from string, active_to string, "
    "base_prod double, daily_decline double"
)
_SAMPLE_FIELDS = f"metric string, job string, instance string, labels map<string,string>, {_TIMESTAMP_FIELDS}, value double"

SCHEMAS = {
    "wells": _WELL_FIELDS,
    "well_updates": f"update_id bigint, {_TIMESTAMP_FIELDS}, op string, {_WELL_FIELDS}",
    "well_readings": "id_well string, prod_date date, prod double, received_at timestamp",
    "well_requests": f"request_id bigint, {_TIMESTAMP_FIELDS}, authorized boolean, date_query string",
    "forecast_requests": (
        f"request_id bigint, {_TIMESTAMP_FIELDS}, authorized boolean, "
        "id_well string, date_start string, date_end string"
    ),
    "request_log": (
        f"request_id bigint, {_TIMESTAMP_FIELDS}, job string, instance string, "
        "handler string, method string, status_code int, duration_s double"
    ),
    "scrapes": f"{_TIMESTAMP_FIELDS}, job string, instance string, ok boolean, body string",
    "metric_samples": _SAMPLE_FIELDS,
    "host_samples": _SAMPLE_FIELDS,
    "releases": f"release_id bigint, {_TIMESTAMP_FIELDS}, job string, instance string, version string",
    "alert_updates": (
        f"{_TIMESTAMP_FIELDS}, job string, alertname string, instance string, severity string, state string, "
        "active_at timestamp, value double, summary string, description string"
    ),
}


def input_path(input_dir: str, table_name: str) -> str:
    """Return the path of a raw table in an input directory."""
    return f"{input_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        input_path(input_dir, table_name)
    )


def stream_input(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a raw table's directory as a file stream with its declared schema."""
    return spark.readStream.schema(SCHEMAS[table_name]).parquet(
        input_path(input_dir, table_name)
    )


def filter_by_job(df: DataFrame, job: str | None) -> DataFrame:
    """Filter to one deployment, or return all rows if `job` is None."""
    return df if job is None else df.filter(F.col("job") == job)


def derive_batch_id(batch_df: DataFrame) -> str:
    """Derive a batch id from the earliest received row, so it is stable when the batch is replayed or grows."""
    row_hash = F.xxhash64(
        *[name for name, dtype in batch_df.dtypes if not dtype.startswith("map")]
    )
    first_row = (
        batch_df.select("received_at", row_hash.alias("hash"))
        .orderBy("received_at", "hash")
        .first()
    )
    return f"load_{first_row.hash % 2**64 if first_row else 0:016x}"


def is_late(allowed_lateness: timedelta = ALLOWED_LATENESS) -> Column:
    """Return a predicate for rows received more than `allowed_lateness` after their event time."""
    return F.col("received_at") > shift_time("ts", allowed_lateness)


def split_into_batches(
    df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split `df` into at most `num_batches` batches of similar size, in `received_at` order."""
    if num_batches < 2:
        return [df]
    probabilities = [index / num_batches for index in range(1, num_batches)]
    quantiles = df.select(
        F.percentile_approx(F.unix_micros("received_at"), probabilities, 100)
    ).first()[0]
    cutoffs = [
        timestamp_literal(from_epoch_micros(micros))
        for micros in sorted(set(quantiles or []))
    ]
    cutoff_filters = [
        F.lit(False),
        *[F.col("received_at") <= cutoff for cutoff in cutoffs],
        F.lit(True),
    ]
    return [
        df.filter(~previous & current) for previous, current in pairwise(cutoff_filters)
    ]
