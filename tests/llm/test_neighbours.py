"""Tests for partition balance and locality, and for nearest-neighbour recall against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wellwatch.llm import queries
from wellwatch.llm.corpus import read_table
from wellwatch.llm.learned_partitions import (
    GRAPH_DEGREE,
    partition_graph,
    build_knn_graph,
)
from wellwatch.llm.neighbours import build_index, calibrate_probes, search


def table(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")
    return df.withColumns(
        {name: F.lit("mine") for name in ("vector", "partition", "score", "rank")}
    )


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    return rng.normal(size=(8, 16))[np.arange(count) % 8] + rng.normal(
        0, 0.3, (count, 16)
    )


def brute_force_knn(vectors, query_id, k=5):
    norms = np.linalg.norm(vectors, axis=1)
    cosines = (vectors * vectors[query_id]).sum(axis=1) / norms / norms[query_id]
    return [
        (n, cosines[n]) for n in np.argsort(-cosines, kind="stable") if n != query_id
    ][:k]


def recall(result_df, vectors, query_ids):
    ground_truth = {
        (query_id, n)
        for query_id in query_ids
        for n, _ in brute_force_knn(vectors, query_id)
    }
    return len(
        ground_truth & {(row.query_id, row.vec_id) for row in result_df.collect()}
    ) / len(ground_truth)


def test_partitions_are_balanced_with_low_edge_cut():
    unit_vectors = generate_clustered_vectors(800) / np.linalg.norm(
        generate_clustered_vectors(800), axis=1, keepdims=True
    )
    edges = np.stack(
        [np.arange(800).repeat(GRAPH_DEGREE), build_knn_graph(unit_vectors).ravel()]
    )
    partition_ids = partition_graph(edges, 800, 8, np.random.default_rng(0))
    assert np.bincount(partition_ids).tolist() == [100] * 8
    assert (partition_ids[edges[0]] != partition_ids[edges[1]]).mean() < 0.05


def test_index_trained_on_sample_covers_all_rows_and_needs_few_probes(spark):
    vectors = generate_clustered_vectors(2_000)
    embeddings_df = table(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, partitions=16, sample_rows=600)
    probes = calibrate_probes(index, embeddings_df.filter("vec_id % 21 = 0"), 5).probes
    assert index.sizes.sum() == 2_000 and probes <= 4
    assert (
        recall(
            search(index, embeddings_df.filter("vec_id % 21 = 1"), 5, probes),
            vectors,
            range(1, 2_000, 21),
        )
        >= 0.9
    )


def test_exhaustive_search_is_exact_with_split_cells_and_ties(spark):
    vectors = generate_clustered_vectors(300)
    vectors[::3] = vectors[0]
    embeddings_df = table(spark, enumerate(vectors.tolist()))
    result_df = search(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id < 40"),
        5,
        probes=100,
        cell_rows=16,
    )
    expected = [
        (q, rank, *hit)
        for q in range(40)
        for rank, hit in enumerate(brute_force_knn(vectors, q), 1)
    ]
    assert np.array(sorted(result_df.collect())) == pytest.approx(
        np.array(expected), abs=1e-12
    )


def test_search_probes_extra_partitions_to_return_k_results(spark):
    embeddings_df = table(spark, enumerate(generate_clustered_vectors(200).tolist()))
    assert (
        search(
            build_index(embeddings_df, partitions=8),
            embeddings_df.filter("vec_id = 0"),
            90,
            probes=1,
        ).count()
        == 90
    )


def test_ignores_invalid_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0.0]),
        (2, [-1e-300, 0.0]),
    ]
    embeddings_df = table(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    results = sorted(
        search(build_index(embeddings_df), embeddings_df, 5, probes=1).collect()
    )
    assert len(results) == 6
    assert [tuple(row) for row in results[:2]] == [
        (0, 1, 1, pytest.approx(0.5**0.5)),
        (0, 2, 2, -1),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_results(spark, rows):
    index = build_index(table(spark, rows))
    assert search(
        index,
        table(spark, rows),
        5,
        calibrate_probes(index, table(spark, rows), 5).probes,
    ).isEmpty()


def test_query_meets_target_recall(spark, recorded_tables):
    rows = read_table(spark, recorded_tables, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    assert (
        recall(
            queries.nearest_neighbours(spark, recorded_tables),
            vectors,
            range(0, len(vectors), 50),
        )
        >= 0.9
    )
