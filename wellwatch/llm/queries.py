"""Queries that run each operator with its production settings on a full table from an input folder."""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellwatch.llm import decontamination, mixing, neighbours, quality, toxicity
from wellwatch.llm.corpus import read_table
from wellwatch.llm.near_duplicates import find_near_duplicate_groups
from wellwatch.llm.pseudonyms import pseudonymise
from wellwatch.llm.repeated_passages import remove_repeated_passages
from wellwatch.llm.token_shards import write_token_shards
from wellwatch.sources.workspace import resolve_output_dir

# This key is public, so anyone can reverse its pseudonyms. Pass a secret key for real data.
EXAMPLE_KEY = "example key"
EXAMPLE_SOURCE_WEIGHTS = (1, 2, 3)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. A third of the ids are `held_out`, with labels excluded from training."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, folder, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    model = quality.fit_quality_model(documents, labels.filter(~held_out))
    return quality.score_quality(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "line_scores",
    )


def pseudonymised_documents(
    spark: SparkSession, folder: str, key: str = EXAMPLE_KEY
) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms."""
    return pseudonymise(
        read_table(spark, folder, "documents").select("doc_id", "text"), key
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    hex_fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", hex_fingerprint, "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that `build_standard_mix` samples from each document."""
    mix = build_standard_mix(read_table(spark, folder, "documents"))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def nearest_neighbours(
    spark: SparkSession, folder: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the `k` nearest neighbours and measured recall for vectors whose id is a multiple of `query_every`."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    index = neighbours.build_index(embeddings)
    calibration = neighbours.calibrate_probes(index, queries, k)
    hits = neighbours.search(index, queries, k, calibration.probes)
    return hits.withColumn("measured_recall", F.lit(calibration.recall))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with previously seen passages removed, and the removed spans."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected severity and toxicity flag."""
    return toxicity.score_toxicity(
        read_table(spark, folder, "documents"), train_severity_model(spark, folder)
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matching items."""
    documents = read_table(spark, folder, "documents")
    matches = decontamination.find_contamination(
        documents, read_table(spark, folder, "benchmark")
    )
    return decontamination.flag_contaminated(documents, matches)


def training_shards(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token shards in training order, and return the sequence index."""
    return write_token_shards(
        read_table(spark, folder, "documents"), resolve_output_dir(spark, output)
    )


def train_severity_model(spark: SparkSession, folder: str) -> toxicity.SeverityModel:
    """Train a severity model on a folder's labelled documents, grading their binary labels into three levels."""
    labels = read_table(spark, folder, "labels").select(
        "doc_id", F.col("toxic").alias("label")
    )
    return toxicity.fit_severity_model(
        read_table(spark, folder, "documents"), labels, toxicity.ESCALATION_THRESHOLDS
    )


def build_standard_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a corpus-sized mix, assigning `EXAMPLE_SOURCE_WEIGHTS` to the ordered sources round-robin."""
    return mixing.plan_source_mix(
        documents,
        dict(zip(mixing.list_sources(documents), cycle(EXAMPLE_SOURCE_WEIGHTS))),
    )
