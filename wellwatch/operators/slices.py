"""Windows partitioned by key and time slice."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.clock import HOUR, to_micros
from wellwatch.operators.sizing import repartition_by_keys

# Limit task size, since a task may hold per-tick aggregates in addition to its sorted rows.
_TASK_GROWTH = 2


@dataclass(frozen=True)
class TimeSlices:
    """Partitions rows that have a `ts` column by `keys` and time slice (`_slice`).

    A slice starts at `_slice` (epoch microseconds), spans `width`, and replicates rows from the preceding `overlap`.
    All windows and aggregations on this partitioning share one shuffle; those ordered by time share one sort.
    If `together` is set to a subset of the keys, rows with the same values and slice are colocated in one task.
    """

    keys: Sequence[str]
    together: Sequence[str] = ()
    width: timedelta = HOUR
    overlap: timedelta = timedelta(0)

    @property
    def partition(self) -> list[str]:
        """The partition columns. The hash comes first so sorts avoid comparing long, similar strings."""
        return ["_hash", *self.keys, "_slice"]

    def over(self, order_by: str = "ts") -> str:
        """Build the SQL OVER clause. `order_by` may end with a window frame specification."""
        return f"OVER (PARTITION BY {', '.join(self.partition)} ORDER BY {order_by})"

    def prepare(self, df: DataFrame, n_rows: int | None = None) -> DataFrame:
        """Assign rows to slices, shuffle them with `repartition_by_keys` and add `_hash`.

        The shuffle is skipped if `df` was already prepared with the same keys and width and enough overlap.
        """
        width = to_micros(self.width)
        overlap = to_micros(self.overlap)
        layout = {"keys": ",".join(self.keys), "width": width}
        existing_layout = df.schema["_slice"].metadata if "_slice" in df.columns else {}
        if (
            layout.items() <= existing_layout.items()
            and overlap <= existing_layout["overlap"]
        ):
            return _trim_overlap(df, overlap)
        ts_micros = F.unix_micros("ts")
        slice_starts = F.sequence(
            ts_micros - F.pmod(ts_micros, width),
            ts_micros + overlap,
            F.lit(width).cast("bigint"),
        )
        exploded = drop_slicing(df).withColumn("_slice", F.explode_outer(slice_starts))
        annotated = exploded.withMetadata("_slice", {**layout, "overlap": overlap})
        repartitioned = repartition_by_keys(
            annotated,
            *(self.together or self.keys),
            "_slice",
            n_rows=n_rows,
            growth=_TASK_GROWTH,
        )
        return repartitioned.selectExpr(
            "*", f"xxhash64({', '.join(self.partition[1:])}) AS _hash"
        )


def drop_slicing(df: DataFrame) -> DataFrame:
    """Drop any replicated rows and helper columns added by `TimeSlices.prepare`."""
    return (
        _trim_overlap(df, 0).drop("_hash", "_slice") if "_slice" in df.columns else df
    )


def _trim_overlap(df: DataFrame, overlap_micros: int) -> DataFrame:
    return df.filter(f"ts IS NULL OR unix_micros(ts) + {overlap_micros} >= _slice")
