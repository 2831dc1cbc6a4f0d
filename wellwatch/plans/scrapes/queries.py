"""Read-only queries over the scrapes in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from wellwatch.plans.scrapes import health
from wellwatch.sources.inputs import read_input
