"""Approximate nearest neighbours by cosine, searched in learned partitions.

Every vector is stored in its most probable partition. A query is routed to several of its most probable
ones, and all vectors there are ranked exactly. How many it takes to reach a given recall is measured, by
brute force for a sample of the queries.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellwatch.llm.batches import group_into_lists
from wellwatch.llm.learned_partitions import PartitionRouter, fit_router
from wellwatch.sources.workspace import materialize_as_table

CELL_ROWS = 2048

_SAMPLE_ROWS_PER_PARTITION = 32
_MAX_SAMPLE_COMPONENTS = 2**23
_PAIR_BATCH_SIZE = 2**13
# Far more than a matrix product and a plain sum of products can differ by.
_ROUNDING_TOLERANCE = 1e-9
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double, probe int"


@dataclass(frozen=True)
class VectorIndex:
    """The `vectors` with their `vec_id` and `partition`, the `router`, and the `sizes` of the partitions."""

    vectors: DataFrame
    router: PartitionRouter
    sizes: np.ndarray

    @property
    def dimension(self) -> int:
        """The length of the vectors."""
        return len(self.router.weights)


@dataclass(frozen=True)
class ProbeCalibration:
    """A number of partitions to search, and the `recall` that it gave on the sampled queries."""

    probes: int
    recall: float


def build_index(
    embeddings: DataFrame,
    partitions: int | None = None,
    sample_rows: int = 16_384,
    seed: int = 0,
) -> VectorIndex:
    """Index every usable row of `vec_id` and `embedding`; other columns are ignored.

    The partitions, by default half the square root of the rows, are learned from a sample of at most
    `sample_rows` rows and 64 MB. Rows take no part if their id or vector is null, or the vector is zero,
    holds a null or non-finite component, or is not of the most common length. Of rows that share an id,
    the one with the greatest vector counts.
    """
    lengths = (
        _filter_valid_embeddings(embeddings)
        .groupBy(F.size("vector").alias("length"))
        .count()
    )
    dimension, rows = lengths.orderBy(F.desc("count"), "length").first() or (1, 0)
    vectors = _deduplicate_by_id(embeddings, dimension)
    drawn = vectors.orderBy(F.xxhash64(F.lit(seed), "vec_id"))
    sample = drawn.limit(
        max(min(sample_rows, _MAX_SAMPLE_COMPONENTS // dimension), 1)
    ).toArrow()
    partitions = partitions or min(
        math.isqrt(rows) // 2, len(sample) // _SAMPLE_ROWS_PER_PARTITION
    )
    router = fit_router(
        _to_unit_vectors(sample["vector"].combine_chunks(), dimension), partitions, seed
    )

    @F.arrow_udf("bigint")
    def home(batch: pa.Array) -> pa.Array:
        return pa.array(
            router.logits(_to_unit_vectors(batch, dimension)).argmax(axis=1)
        )

    indexed = materialize_as_table(vectors.withColumn("partition", home("vector")))
    counts = dict(indexed.groupBy("partition").count().collect())
    return VectorIndex(
        indexed,
        router,
        np.array([counts.get(number, 0) for number in range(len(router.biases))]),
    )


def calibrate_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.95,
    sample_queries: int = 256,
) -> ProbeCalibration:
    """The fewest probes that find `target_recall` of the true neighbours of a sample of the queries."""
    sample = (
        _deduplicate_by_id(queries, index.dimension)
        .orderBy(F.xxhash64("vec_id"))
        .limit(sample_queries)
    )
    exact = _search_nearest(
        index, sample, sample_queries, k, len(index.sizes), CELL_ROWS
    )
    found_by = dict(exact.groupBy("probe").count().collect())
    if not found_by:
        return ProbeCalibration(1, 1.0)
    found = np.cumsum([found_by.get(probe, 0) for probe in range(len(index.sizes))])
    recalls = found / found[-1]
    probes = int(np.searchsorted(recalls, min(target_recall, 1))) + 1
    return ProbeCalibration(probes, float(recalls[probes - 1]))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Each query's `k` nearest in its `probes` partitions: `query_id`, `rank` from 1, `vec_id` and `score`.

    The score is the cosine in double precision, and ties go to the smaller id. Queries are read like the
    rows of `build_index`, and never find the row of their own id. One whose partitions hold too few rows
    searches further ones, so it gets fewer than `k` only if the index has no more.

    A task compares about `cell_rows` queries with as many vectors at a time, however large or popular
    their partition.
    """
    usable = materialize_as_table(_deduplicate_by_id(queries, index.dimension))
    nearest = _search_nearest(index, usable, usable.count(), k, probes, cell_rows)
    return nearest.select("query_id", "rank", "vec_id", "score")


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>").alias("vector")
    rows = embeddings.select(F.col("vec_id").cast("bigint"), vector)
    # NaN sorts above infinity, and null first.
    largest = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    is_whole = F.get(F.sort_array("vector"), 0).isNotNull()
    return rows.filter(
        F.col("vec_id").isNotNull() & (largest > 0) & (largest < math.inf) & is_whole
    )


def _deduplicate_by_id(embeddings: DataFrame, dimension: int) -> DataFrame:
    fitting = _filter_valid_embeddings(embeddings).filter(F.size("vector") == dimension)
    return fitting.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _to_scaled_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """The vectors, each scaled by a power of two, which changes no cosine and keeps squares in range."""
    matrix = vectors.flatten().to_numpy().reshape(-1, dimension)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, dimension)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _search_nearest(
    index: VectorIndex,
    queries: DataFrame,
    count: int,
    k: int,
    probes: int,
    cell_rows: int,
) -> DataFrame:
    """The ranked hits of at most `count` queries, each with the number of the `probe` that found it."""
    router = index.router
    sizes = index.sizes
    dimension = index.dimension

    @F.arrow_udf("array<bigint>")
    def route(batch: pa.Array) -> pa.Array:
        ranking = router.ranking(_to_unit_vectors(batch, dimension))
        rows_before = sizes[ranking].cumsum(axis=1) - sizes[ranking]
        is_probed = (np.arange(len(sizes)) < probes) | (rows_before <= k)
        return group_into_lists(
            ranking[is_probed], np.nonzero(is_probed)[0], len(batch)
        )

    def rerank(asked: pa.Table, stored: pa.Table) -> pa.Table:
        return _top_k_in_cell(asked, stored, dimension, k)

    def all_below(limit: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), limit - 1))

    cells = F.get(
        F.lit(np.maximum(-(-sizes // cell_rows), 1).tolist()),
        F.col("partition").cast("int"),
    )
    waves = F.lit(max(math.ceil(count / cell_rows), 1))
    asked = (
        queries.select(
            "vec_id",
            "vector",
            F.posexplode(route("vector")).alias("probe", "partition"),
        )
        .withColumn("wave", F.pmod(F.xxhash64("vec_id"), waves))
        .withColumn("cell", all_below(cells))
    )
    stored = index.vectors.withColumn("cell", F.pmod(F.xxhash64("vec_id"), cells))
    stored = stored.withColumn("wave", all_below(waves))
    meeting = ("partition", "cell", "wave")
    hits = (
        asked.groupBy(*meeting)
        .cogroup(stored.groupBy(*meeting))
        .applyInArrow(rerank, _HITS_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def _top_k_in_cell(
    asked: pa.Table, stored: pa.Table, dimension: int, k: int
) -> pa.Table:
    """Each query's `k` best of some vectors.

    A matrix product makes the shortlist. Its last digits depend on where a row lies, so the shortlist is
    scored again pair by pair, which gives equal vectors equal scores.
    """
    left, right = (
        _to_scaled_matrix(side["vector"].combine_chunks(), dimension)
        for side in (asked, stored)
    )
    query_ids = asked["vec_id"].to_numpy()
    vec_ids = stored["vec_id"].to_numpy()
    norms = np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    is_other = query_ids[:, None] != vec_ids
    rough = np.where(is_other, left @ right.T / norms, -np.inf)
    floors = np.partition(rough, -k, axis=1)[:, [-k]] if len(right) > k else -np.inf
    rows, columns = np.nonzero(is_other & (rough >= floors - _ROUNDING_TOLERANCE))

    scores = np.zeros(len(rows))
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        some = slice(start, start + _PAIR_BATCH_SIZE)
        scores[some] = (left[rows[some]] * right[columns[some]]).sum(axis=1)
    scores /= norms[rows, columns]
    order = np.lexsort((vec_ids[columns], -scores, rows))
    best = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return pa.table(
        {
            "query_id": query_ids[rows[best]],
            "vec_id": vec_ids[columns[best]],
            "score": scores[best],
            "probe": asked["probe"].to_numpy()[rows[best]],
        }
    )
