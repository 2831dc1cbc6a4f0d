"""Read-only queries over the request log in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from wellwatch.plans.traffic import reports
from wellwatch.sources.inputs import read_input
