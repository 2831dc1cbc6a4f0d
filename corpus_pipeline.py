"""Pipeline that turns raw documents into token shards in training order.

Each stage takes a SparkSession, the previous stage's output and the input directory. Every stage except the
last preserves the input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from wellwatch.llm.batches import configure_arrow_batch_size
from wellwatch.llm.corpus import read_table
from wellwatch.llm.decontamination import drop_contaminated, find_contamination
from wellwatch.llm.mixing import apply_mix_plan
from wellwatch.llm.near_duplicates import drop_near_duplicates
from wellwatch.llm.queries import train_severity_model, build_standard_mix
from wellwatch.llm.token_shards import write_token_shards
from wellwatch.llm.toxicity import drop_toxic
from wellwatch.sources.workspace import materialize_as_table, resolve_output_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Texts with no words are kept."""
    configure_arrow_batch_size(spark)
    return drop_toxic(docs, train_severity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group. Texts with no words form one group."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from `sf_dir`. Texts with no words are kept."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def resample_by_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source, including null, to its weight. Texts with no words are dropped."""
    return apply_mix_plan(docs, build_standard_mix(docs))


def write_training_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Write all rows, including duplicates, to shards in the shared directory and return the shard index."""
    configure_arrow_batch_size(spark)
    return write_token_shards(docs, resolve_output_dir(spark))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", resample_by_source_weights),
    ("token_shards", write_training_shards),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
