"""Size shuffle partitions by row count.

Adaptive query execution sizes tasks by compressed bytes and never exceeds the session's shuffle partition
count. Samples compress so well that such a task holds millions of rows and spills when sorting.
"""

import math

from pyspark.sql import Column, DataFrame

from wellwatch.operators.frames import get_shuffle_partitions
from wellwatch.sources import files

TASK_ROWS_SETTING = "spark.wellwatch.task.rows"
DEFAULT_TASK_ROWS = 250_000

# Above this partition count, map tasks also buffer and spill rows, so prefer somewhat larger tasks first.
_BYPASS_MERGE_THRESHOLD = 200
_MAX_GROWTH = 4


def estimate_task_count(
    df: DataFrame, n_rows: int | None = None, growth: int = _MAX_GROWTH
) -> int | None:
    """Estimate the number of tasks needed for `n_rows`, or return None if Spark's default is sufficient.

    `n_rows` defaults to the estimated row count of the DataFrame's input Parquet files, before filtering.
    Once map-side buffering is unavoidable, each task takes `growth` times the configured row count.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    if rows_per_task < 1:
        raise ValueError(f"{TASK_ROWS_SETTING} must be at least 1")
    target_tasks = math.ceil(
        (estimate_input_rows(df) if n_rows is None else n_rows) / rows_per_task
    )
    shuffle_partitions = get_shuffle_partitions(df)
    if target_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return None
    if target_tasks <= _BYPASS_MERGE_THRESHOLD * _MAX_GROWTH:
        return max(shuffle_partitions, min(target_tasks, _BYPASS_MERGE_THRESHOLD))
    return max(shuffle_partitions, math.ceil(target_tasks / growth))


def estimate_input_rows(df: DataFrame) -> int:
    """Estimate the row count of a DataFrame's input Parquet files without running a Spark job."""
    return files.estimate_row_count(df.sparkSession, df.inputFiles())


def repartition_by_keys(
    df: DataFrame,
    *keys: Column | str,
    n_rows: int | None = None,
    growth: int = _MAX_GROWTH,
) -> DataFrame:
    """Repartition by `keys`, using `estimate_task_count` to choose the number of partitions.

    Choose keys that adjacent rows share: shuffle data compresses far better when those rows stay together.
    """
    n_partitions = estimate_task_count(df, n_rows, growth)
    return (
        df.repartition(n_partitions, *keys) if n_partitions else df.repartition(*keys)
    )
