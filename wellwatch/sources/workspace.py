"""Intermediate results, stored in the cluster's shared directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wellwatch.sources import files

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (current_dir or "").startswith(
        f"{files.qualify_path(spark, configured_dir)}/"
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wellwatch-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if set, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/run-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into a reliable checkpoint, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    # toDF assigns new attribute IDs, so joining the checkpoint to its source DataFrame is unambiguous.
    return rows.toDF(*rows.columns).checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table that lasts until the application ends.

    Use this instead of `materialize` in loops. A checkpoint inherits its plan's size estimate, which
    joins multiply. After a dozen iterations the estimate has millions of digits and query planning
    stalls. Writing a table resets the estimate to the actual size.
    """
    spark = rows.sparkSession
    path = f"{files.create_scratch_dir(spark, get_shared_dir(spark))}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
