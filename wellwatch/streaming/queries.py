"""Queries that run each streaming job by replaying a recorded table from an input directory."""

from pyspark.sql import DataFrame, SparkSession

from wellwatch.sources.inputs import (
    DEFAULT_NUM_BATCHES,
    input_path,
    read_input,
    split_into_batches,
)
from wellwatch.sources.workspace import resolve_output_dir
