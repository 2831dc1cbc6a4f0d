"""Spark session setup for the CLI.

Results do not depend on these settings, so the library also runs on an externally created session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_DEFAULTS = {
    "spark.app.name": "wellwatch",
    "spark.ui.enabled": "false",
    # Streams checkpoint in every micro-batch, so Spark must clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One batch of the monitoring pipeline generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time that it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # File sizes underestimate data that is exploded later, so broadcast based on AQE runtime statistics only.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Samples and snapshots compress about 30x, so even a small input split holds a lot of data.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Concurrent writers let a task write to a few partitions without sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Unlike the legacy INT96 default, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming deduplication state on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with `settings`. `SQL_DEFAULTS` apply only to keys that are not already set."""
    spark = SparkSession.builder.config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    ).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
