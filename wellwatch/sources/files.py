"""Utilities for marker files and staging directories on any Hadoop-compatible file system."""

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from random import Random
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_MAX_SAMPLED_FOOTERS = 48


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of a table's first partition column from its directory names."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    return [name.partition("=")[2] for name in names if name.startswith(f"{column}=")]


def estimate_row_count(spark: SparkSession, paths: Sequence[str]) -> int:
    """Estimate the total row count of the Parquet files at the given URIs from a bounded sample of footers."""
    if not paths:
        return 0
    uri_cls, path_cls, input_file_cls, read_options_cls, reader_cls = (
        getattr(spark._jvm, class_name)
        for class_name in (
            "java.net.URI",
            "org.apache.hadoop.fs.Path",
            "org.apache.parquet.hadoop.util.HadoopInputFile",
            "org.apache.parquet.HadoopReadOptions",
            "org.apache.parquet.hadoop.ParquetFileReader",
        )
    )
    conf = spark._jsc.hadoopConfiguration()
    options = read_options_cls.builder(conf).build()
    row_counts = []
    for path in Random(0).sample(sorted(paths), min(len(paths), _MAX_SAMPLED_FOOTERS)):
        # Skip unreadable files. The scan will report the error if it actually needs them.
        with suppress(Py4JJavaError):
            with closing(
                reader_cls.open(
                    input_file_cls.fromPath(path_cls(uri_cls(path)), conf), options
                )
            ) as reader:
                row_counts.append(reader.getRecordCount())
    return sum(row_counts) * len(paths) // max(len(row_counts), 1)


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a marker file, or an empty string if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a marker file with `text`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


@contextmanager
def staging_dir(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under `parent`, deleted on success and kept for recovery on failure."""
    path = f"{parent}/{uuid4().hex}"
    yield path
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def create_scratch_dir(spark: SparkSession, parent: str) -> str:
    """Create an empty directory under `parent` that is deleted when the application exits."""
    path = f"{parent}/table-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
