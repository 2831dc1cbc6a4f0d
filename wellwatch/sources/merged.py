"""Persistent tables with one row per key, maintained by batch upserts."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellwatch.functions.clock import from_epoch_micros, timestamp_literal
from wellwatch.operators.frames import max_row_per_key, ordering_struct
from wellwatch.operators.joins import size_aware_join
from wellwatch.operators.sizing import estimate_task_count
from wellwatch.sources import files
from wellwatch.sources.tables import Table
from wellwatch.sources.workspace import run_concurrently, materialize

NUM_BUCKETS_CONFIG_KEY = "spark.wellwatch.table.buckets"
DEFAULT_NUM_BUCKETS = 8


def with_bucket(
    df: DataFrame,
    table: Table,
    key_columns: Sequence[str],
    default_num_buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Add the partition column `bucket`, a hash of the key columns.

    A new table takes its bucket count from `NUM_BUCKETS_CONFIG_KEY`, if set. The count never changes afterwards.
    """
    spark = df.sparkSession
    marker_path = table.marker("buckets")
    if not (num_buckets := files.read_marker(spark, marker_path)):
        num_buckets = spark.conf.get(NUM_BUCKETS_CONFIG_KEY, str(default_num_buckets))
        if int(num_buckets) < 1:
            raise ValueError(f"{NUM_BUCKETS_CONFIG_KEY} must be at least 1")
        files.write_marker(spark, marker_path, num_buckets)
    return df.withColumn(
        "bucket", F.pmod(F.xxhash64(*key_columns), int(num_buckets)).cast("int")
    )


@dataclass(frozen=True)
class ConflictSink:
    """Destination for rows superseded by a row with the same key but a different value in `column`."""

    column: str
    table: Table


@dataclass(frozen=True)
class UpsertTable:
    """A partitioned table that keeps the row with the highest `precedence` for each key.

    Taking a maximum is idempotent and commutative, so batches can be split arbitrarily, arrive out of
    order and be replayed. An interrupted merge is completed by rerunning it.
    The key must determine the partition, and only one merge may run at a time.
    """

    table: Table
    key: Sequence[str]
    precedence: Sequence[Column | str] = ()
    conflicts: ConflictSink | None = None

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch, appending new keys and rewriting only the partitions with updated rows."""
        spark = batch_df.sparkSession
        self._finish_rewrite(spark)
        candidates_df = _union_with_stored_flag(self._rivals(batch_df), batch_df)
        repartitioned_df = self._arranged(candidates_df)
        resolved_df = materialize(
            self._verdicts(
                candidates_df if repartitioned_df is None else repartitioned_df
            )
        )
        table = (
            self.table
            if repartitioned_df is None
            else replace(self.table, cluster_time=None, rebalance=False)
        )

        partition = self.table.partition_name()
        changed_partitions, stale_partitions, has_conflicts = resolved_df.select(
            F.collect_set(F.when(F.expr("NOT _stored"), partition)),
            F.collect_set(F.when(F.expr("_known AND NOT _stored"), partition)),
            F.bool_or("_disputed"),
        ).first()
        changes_df = resolved_df.filter("NOT _stored").select(*batch_df.columns)
        needs_rewrite = partition.isin(stale_partitions)

        write_tasks = []
        if has_conflicts:
            write_tasks.append(
                lambda: self._set_aside_losers(candidates_df, resolved_df)
            )
        if len(changed_partitions) > len(stale_partitions):
            write_tasks.append(lambda: table.append(changes_df.filter(~needs_rewrite)))
        run_concurrently(spark, *write_tasks)
        if stale_partitions:
            stored_df = self.table.read(spark, batch_df.schema).filter(needs_rewrite)
            self._rewrite(self._updated(stored_df, changes_df.filter(needs_rewrite)))

    def merge_all(self, batches: Sequence[DataFrame]) -> DataFrame:
        """Merge the batches sequentially and return the table's contents."""
        for batch_df in batches:
            self.merge(batch_df)
        return self.read(batches[0].sparkSession, batches[0].schema)

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read the current row for each key. If `schema` is omitted, the table must not be empty."""
        return self.table.read(
            spark, schema or spark.read.parquet(self.table.path).schema
        )

    def _rivals(self, batch_df: DataFrame) -> DataFrame:
        """Read the stored rows, pruned to the batch's partitions and its `cluster_time` range."""
        spark = batch_df.sparkSession
        time_col = self.table.cluster_time
        stored_df = self.table.read(spark, batch_df.schema)
        if not files.exists(spark, self.table.path):
            return stored_df
        bound_exprs = [
            F.unix_micros(agg_fn(time_col)) for agg_fn in (F.min, F.max) if time_col
        ]
        partitions, *bounds = batch_df.select(
            F.collect_set(self.table.partition_name()), *bound_exprs
        ).first()
        if time_col and partitions:
            stored_df = stored_df.filter(
                F.col(time_col).between(
                    *[timestamp_literal(from_epoch_micros(bound)) for bound in bounds]
                )
            )
        return stored_df.filter(self.table.partition_name().isin(partitions))

    @property
    def _grouping(self) -> list[str]:
        """The grouping key. Time-clustered tables put partition columns first, then follow the file sort order."""
        if not self.table.cluster_time:
            return list(self.key)
        sort_keys = [name for name in self.table.sort_by if name in self.key]
        return list(dict.fromkeys([*self.table.partition_by, *sort_keys, *self.key]))

    def _arranged(self, df: DataFrame) -> DataFrame | None:
        """Range-partition a large input so deduplication and writing share a shuffle; None if not beneficial."""
        num_tasks = self.table.cluster_time in self.key and estimate_task_count(
            df, df.count()
        )
        return self.table.in_ranges(df, num_tasks) if num_tasks else None

    def _updated(self, stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return the changed rows plus the stored rows that they do not supersede."""
        repartitioned_df = self._arranged(stored_df.unionByName(changes_df))
        if repartitioned_df is not None:
            return max_row_per_key(repartitioned_df, self._grouping, self.precedence)
        return size_aware_join(
            stored_df, changes_df.select(*self.key), self.key, "left_anti"
        ).unionByName(changes_df)

    def _verdicts(self, candidates_df: DataFrame) -> DataFrame:
        """Return the highest-precedence row for each changed or conflicting key. Ties keep the stored row."""
        has_conflict = F.lit(False)
        if self.conflicts:
            value = F.col(self.conflicts.column)
            is_partially_null = F.count(value).between(1, F.count("*") - 1)
            has_conflict = is_partially_null | ~F.min(value).eqNullSafe(F.max(value))
        return (
            candidates_df.groupBy(*self._grouping)
            .agg(
                F.max(
                    ordering_struct(
                        candidates_df, self._grouping, [*self.precedence, "_stored"]
                    )
                ).alias("winner"),
                F.max("_stored").alias("_known"),
                has_conflict.alias("_disputed"),
            )
            .select(*self._grouping, "winner.*", "_known", "_disputed")
            .filter("_disputed OR NOT _stored")
            .select(*candidates_df.columns, "_known", "_disputed")
        )

    def _set_aside_losers(
        self, candidates_df: DataFrame, resolved_df: DataFrame
    ) -> None:
        """Write superseded conflicting rows to the sink. Runs before any rewrite, so a crash cannot lose them."""
        df = candidates_df.drop("_stored")
        value = F.col(self.conflicts.column)
        resolved_values_df = resolved_df.filter("_disputed").select(
            *self.key, value.alias("_winning")
        )
        conflicts_df = size_aware_join(df, resolved_values_df, self.key).filter(
            ~value.eqNullSafe(F.col("_winning"))
        )
        UpsertTable(self.conflicts.table, key=df.columns).merge(
            materialize(conflicts_df.select(*df.columns))
        )

    @property
    def _rewrite_marker(self) -> str:
        return f"{self.table.path}/_rewrites/pending"

    def _rewrite(self, df: DataFrame) -> None:
        """Overwrite partitions from a staged copy, so that an interrupted rewrite can be recovered."""
        spark = df.sparkSession
        with files.staging_dir(spark, f"{self.table.path}/_rewrites") as staging_path:
            df.write.parquet(staging_path)
            files.write_marker(spark, self._rewrite_marker, staging_path)
            self._finish_rewrite(spark)

    def _finish_rewrite(self, spark: SparkSession) -> None:
        staging_path = files.read_marker(spark, self._rewrite_marker)
        if staging_path:
            self.table.replace_partitions(spark.read.parquet(staging_path))
            files.write_marker(spark, self._rewrite_marker, "")


@dataclass(frozen=True)
class MergeOnReadTable(UpsertTable):
    """An `UpsertTable` for batches that update a few rows in every partition. Keys must not be null.

    Updates are appended to a small corrections table, which `read` applies. They are compacted once pending and
    incoming rows exceed `max_pending` times the base table's row count, which bounds write amplification.
    The base files hold one row per key, and reflect all changes after compaction with `fold`.
    """

    max_pending: float = 0.1

    def __post_init__(self) -> None:
        if self.conflicts:
            raise ValueError("a table with corrections does not set conflicts aside")

    def merge(self, batch_df: DataFrame) -> None:
        """Append the batch's new keys to the base table and its updates to the corrections table."""
        spark = batch_df.sparkSession
        self._finish_rewrite(spark)
        corrections = self._corrections(spark)
        stored_df, pending_df = (
            table.read(spark, batch_df.schema) for table in (self.table, corrections)
        )
        if (
            pending_df.unionByName(batch_df).count()
            > self.max_pending * stored_df.count()
        ):
            self._fold_in(pending_df.unionByName(batch_df))
            return

        existing_df = self._rivals(batch_df).unionByName(pending_df)
        existing_df = size_aware_join(
            existing_df, batch_df.select(*self.key), self.key, "left_semi"
        )
        changes_df = materialize(
            self._verdicts(_union_with_stored_flag(existing_df, batch_df))
        )
        is_update = F.col("_known")
        has_inserts, has_updates = changes_df.select(
            F.bool_or(~is_update), F.bool_or(is_update)
        ).first()
        if has_inserts:
            self.table.append(changes_df.filter(~is_update).select(*batch_df.columns))
        if has_updates:
            corrections.append(
                changes_df.filter(is_update).select(*batch_df.columns).hint("rebalance")
            )

    def fold(self, spark: SparkSession) -> None:
        """Compact pending corrections into the base table immediately."""
        corrections = self._corrections(spark)
        if corrections.is_written(spark):
            self._fold_in(spark.read.parquet(corrections.path))

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read the current row for each key. Only keys with pending corrections are deduplicated."""
        stored_df = super().read(spark, schema)
        corrections = self._corrections(spark)
        if not files.exists(spark, corrections.path):
            return stored_df
        pending_df = corrections.read(spark, stored_df.schema)
        unmatched_df, matched_df = (
            size_aware_join(stored_df, pending_df.select(*self.key), self.key, how)
            for how in ("left_anti", "left_semi")
        )
        resolved_df = max_row_per_key(
            pending_df.unionByName(matched_df), self.key, self.precedence
        )
        return resolved_df.unionByName(unmatched_df)

    def _fold_in(self, df: DataFrame) -> None:
        """Merge `df`, which must include all pending corrections, and only then advance their generation."""
        spark = df.sparkSession
        super().merge(df)
        files.write_marker(
            spark, self.table.marker("generation"), str(self._generation(spark) + 1)
        )

    def _generation(self, spark: SparkSession) -> int:
        return int(files.read_marker(spark, self.table.marker("generation")) or 0)

    def _corrections(self, spark: SparkSession) -> Table:
        return Table(
            f"{self.table.path}_corrections/generation={self._generation(spark)}"
        )


def _union_with_stored_flag(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    return stored_df.withColumn("_stored", F.lit(True)).unionByName(
        batch_df.withColumn("_stored", F.lit(False))
    )
