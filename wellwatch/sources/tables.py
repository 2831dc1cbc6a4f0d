"""Output tables: plain Parquet or JSON directories that any Spark job can read."""

import json
import secrets
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellwatch.functions.clock import MINUTE, floor_time, utc_date
from wellwatch.operators.sizing import estimate_task_count
from wellwatch.sources import files

CLUSTER_WIDTH = 10 * MINUTE

# Partition values that are valid directory names on every file system and that Spark reads back unchanged.
_SAFE_PARTITION_VALUE_PATTERN = r"\A[A-Za-z][A-Za-z0-9_]{0,199}\z"
_FALLBACK_PARTITION_VALUE = "_other"
_FULL_NAME_COLUMN = "full_name"


def with_day(df: DataFrame, time_col: str) -> DataFrame:
    """Add the partition column `day`, the UTC date of `time_col`."""
    return df.withColumn("day", utc_date(time_col))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and can prune from a query plan."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*columns).filter("false")


@dataclass(frozen=True)
class Table:
    """A file-based table, partitioned by `partition_by` and sorted by `sort_by` within each file.

    Writes are rebalanced, which compacts a small partition into one file and splits a skewed one
    into many. With `cluster_time`, each file covers narrow ranges of that column, and large
    inputs are range-partitioned with `in_ranges` instead.

    `free_text` names a partition column with externally supplied values. Values that are unsafe as
    directory names go to the fallback partition `_other` and are preserved in its `full_name` column.
    """

    path: str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    cluster_time: str | None = None
    free_text: str | None = None
    rebalance: bool = True
    file_format: str = "parquet"

    def is_written(self, spark: SparkSession) -> bool:
        """Return whether a write to the table has completed."""
        return files.exists(spark, f"{self.path}/_SUCCESS")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not files.exists(spark, self.path):
            return empty_dataframe(spark, schema)
        read_schema = (
            StructType([*schema]).add(_FULL_NAME_COLUMN, "string")
            if self.free_text
            else schema
        )
        df = spark.read.schema(read_schema).format(self.file_format).load(self.path)
        if self.free_text:
            # Union two branches so that filters on this column still get partition pruning.
            is_fallback = F.col(self.free_text) == _FALLBACK_PARTITION_VALUE
            restored_df = df.filter(is_fallback).withColumn(
                self.free_text, F.col(_FULL_NAME_COLUMN)
            )
            df = df.filter(~is_fallback).union(restored_df)
        return df.select(*schema.names)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with `df` and read it back."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save()
        return self.read(df.sparkSession, df.schema)

    def write_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`, without listing the others."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save()

    def replace_partitions(self, df: DataFrame) -> DataFrame:
        """Overwrite the partitions present in `df` and return the entire table."""
        self.write_partitions(df)
        return self.read(df.sparkSession, df.schema)

    def replace_load(self, df: DataFrame, load_id: str) -> DataFrame:
        """Run `replace_partitions` for one load. The table's partition columns must include `load`."""
        return self.replace_partitions(df.withColumn("load", F.lit(load_id)))

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        # Use a random attempt ID: with a shared one, Hadoop would also commit files left by a killed job.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(df).mode("append").options(**attempt_options).save()

    def ensure(
        self, spark: SparkSession, version: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the table, overwriting it with `compute()` unless `version` is already fully written."""
        marker_path = f"{self.path}/_VERSION"
        schema_json, _, stored_version = files.read_marker(
            spark, marker_path
        ).partition("\n")
        if stored_version == version:
            return self.read(spark, StructType.fromJson(json.loads(schema_json)))
        if stored_version:
            files.write_marker(spark, marker_path, "")
        df = self.replace(compute())
        files.write_marker(spark, marker_path, f"{df.schema.json()}\n{version}")
        return df

    def in_ranges(self, df: DataFrame, num_tasks: int) -> DataFrame:
        """Range-partition `df` evenly, giving each task adjacent table partitions or a time range of one."""
        return df.repartitionByRange(num_tasks, *self.partition_by, self.cluster_time)

    def partition_name(self) -> Column:
        """Return a string column that identifies each row's partition."""
        return F.concat_ws(
            "/",
            *[self._folder(col_name).cast("string") for col_name in self.partition_by],
        )

    def marker(self, kind: str) -> str:
        """Return the path of a hidden marker file, stored next to the table so it survives overwrites."""
        parent_dir, _, table_name = self.path.rpartition("/")
        return f"{parent_dir}/.{table_name}.{kind}"

    def _folder(self, col_name: str) -> Column:
        value = F.col(col_name)
        if col_name != self.free_text:
            return value
        return F.when(value.rlike(_SAFE_PARTITION_VALUE_PATTERN), value).otherwise(
            _FALLBACK_PARTITION_VALUE
        )

    def _claim(self, df: DataFrame) -> None:
        """Record a new table's columns in a marker file.

        Reject an existing directory without a matching marker, to avoid overwriting unrelated data.
        """
        marker_path = self.marker("table")
        columns = ",".join(sorted(df.columns))
        if files.read_marker(df.sparkSession, marker_path) != columns:
            if files.exists(df.sparkSession, self.path):
                raise FileExistsError(
                    f"{self.path} exists and holds something other than this table"
                )
            files.write_marker(df.sparkSession, marker_path, columns)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        self._claim(df)
        if self.free_text:
            partition_value = self._folder(self.free_text)
            original_value = F.when(
                partition_value == _FALLBACK_PARTITION_VALUE, F.col(self.free_text)
            )
            df = df.withColumns(
                {self.free_text: partition_value, _FULL_NAME_COLUMN: original_value}
            )
        if self.cluster_time and (num_tasks := estimate_task_count(df)):
            df = self.in_ranges(df, num_tasks)
        elif self.cluster_time:
            clustered_df = df.withColumn(
                "_cluster", floor_time(self.cluster_time, CLUSTER_WIDTH)
            )
            df = clustered_df.hint("rebalance", *self.partition_by, "_cluster").drop(
                "_cluster"
            )
        elif self.partition_by and self.rebalance:
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.format(self.file_format).option("path", self.path)
        return writer.partitionBy(*self.partition_by)
