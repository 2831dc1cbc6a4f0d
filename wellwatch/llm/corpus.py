"""Helpers for reading corpus tables, building document join keys and sampling labelled documents."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellwatch.operators.joins import lookup_join
from wellwatch.sources.inputs import input_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LABEL_ROW_BYTES = 32


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `embeddings` or `pages` table with all its columns."""
    return spark.read.parquet(input_path(folder, name))


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def document_key(*extra_cols: str) -> Column:
    """Build a non-null join key from `doc_id` and a hash of `text` and `extra_cols`."""
    return F.concat_ws(
        "/", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text", *extra_cols))
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample at most `max_documents` labelled documents, returning `text`, `label` and the sort key `draw`.

    `labels` holds `doc_id` and an integer `label`; rows with a null in either are ignored. Duplicate ids
    are collapsed to their maximum label and text. Sampling is deterministic and depends only on the ids.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    texts = documents.select("doc_id", "text")
    sample = lookup_join(
        texts, sampled_labels, ["doc_id"], size_bound=max_documents * _LABEL_ROW_BYTES
    )
    return sample.groupBy("draw", "label").agg(F.max("text").alias("text"))
