"""Tests for highest-quotient apportionment and block-based mixing of sources to their target sizes."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import documents, edge_case_rows, generate_prose
from wellwatch.llm import queries
from wellwatch.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from wellwatch.llm.mixing import plan_source_mix, apply_mix_plan, list_sources

WEIGHTS = {"large": 1, "medium": 2, None: 3}


@pytest.fixture(scope="module")
def corpus(spark):
    """Corpus with three sources of 8,000, 1,800 and 200 words."""
    sources = ["large"] * 200 + ["medium"] * 45 + [None] * 5
    return documents(
        spark,
        [
            (n, generate_prose(20 + n % 5 * 10, n), source)
            for n, source in enumerate(sources)
        ],
    )


@pytest.fixture(scope="module")
def mix(corpus):
    return plan_source_mix(corpus, WEIGHTS, block_words=16, blocks_per_shard=50)


@given(
    st.lists(st.tuples(st.integers(0, 12), st.integers(0, 40)), max_size=6),
    st.integers(0, 90),
)
def test_apportionment_matches_sequential_allocation(parties, seats):
    expected = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            n
            for n, (votes, limit) in enumerate(parties)
            if votes and expected[n] < limit
        ]:
            expected[
                max(
                    eligible, key=lambda n: Fraction(parties[n][0], 2 * expected[n] + 1)
                )
            ] += 1
    votes, limits = np.array(parties).reshape(-1, 2).T
    assert apportion_sainte_lague(votes, seats, limits).tolist() == expected


def test_capped_shares_fully_redistribute_excess():
    shares = allocate_capped_shares(
        100, np.array([1.0, 2, 3, 0]), np.array([300, 45, 10, 50])
    )
    assert shares.tolist() == [45, 45, 10, 0]


def test_sources_reach_targets_with_uniform_repetition(mix):
    rows = mix.documents.collect()
    for source, expected in {"large": 4_000, "medium": 5_400, None: 600}.items():
        source_rows = [row for row in rows if row.source == source]
        epochs = [row.taken / row.size for row in source_rows]
        assert {row.target for row in source_rows} == {expected}
        assert abs(sum(row.taken for row in source_rows) - expected) <= 16
        assert (
            max(epochs) <= 3
            and max(epochs) - min(epochs) <= 1
            and sum(n % 1 > 0 for n in epochs) <= 1
        )


def test_each_shard_meets_its_block_quotas(mix):
    blocks = (
        mix.pieces.groupBy("shard", "source", "block")
        .agg(F.sum("n_words").alias("words"))
        .collect()
    )
    quotas = {(row.shard, row.source): row.blocks for row in mix.quotas.collect()}
    assert Counter((row.shard, row.source) for row in blocks) == quotas
    assert len({(row.source, row.block) for row in blocks}) == len(blocks)
    assert Counter(row.words for row in blocks) == {16: 624, 8: 2}
    for shard in range(12):
        assert (
            sum(quotas[shard, source] for source in WEIGHTS) == 50
            and abs(quotas[shard, "large"] - 20) <= 1
        )


def test_plan_depends_on_seed_but_not_partitioning(corpus, mix):
    def collect_plan(df, seed):
        return set(
            plan_source_mix(df, WEIGHTS, block_words=16, seed=seed).documents.collect()
        )

    assert (
        collect_plan(corpus.repartition(3), 0)
        == set(mix.documents.collect())
        != collect_plan(corpus, 1)
    )


def test_output_word_counts_match_plan_for_edge_case_rows(spark):
    docs_df = documents(
        spark,
        [*edge_case_rows(), (1, generate_prose(9, 1), "unweighted"), (2, "", "silent")],
    )
    plan = plan_source_mix(docs_df, {"web": 1, None: 1, "silent": 1}, budget_share=1.5)
    planned_rows = plan.documents.collect()
    mixed_df = apply_mix_plan(docs_df, plan)
    planned_words, output_words = Counter(), Counter()
    for row in planned_rows:
        planned_words[row.doc_id] += row.taken
    for row in mixed_df.collect():
        output_words[row.doc_id] += len(row.text.split())
        assert row.n_chars == len(row.text) and row.size == "mine"
    assert len(planned_rows) == docs_df.count() and mixed_df.dtypes == docs_df.dtypes
    assert (
        output_words == planned_words
        and planned_words[None] == 120
        and planned_words[1] == planned_words[900] == 0
        and planned_words[906] >= 80
    )


def test_empty_input_produces_empty_mix(spark):
    empty_df = documents(spark, [])
    assert apply_mix_plan(empty_df, queries.build_standard_mix(empty_df)).isEmpty()


def test_sources_are_sorted_by_code_point_with_nulls_last(spark):
    expected = ["", "B", "a", "\uffff", "🙂", None]
    assert (
        list_sources(
            documents(spark, [(1, "text", source) for source in reversed(expected)])
        )
        == expected
    )


def test_query_meets_all_source_targets(spark, small_tables):
    totals = (
        queries.source_mix(spark, small_tables)
        .groupBy("source", "target")
        .sum("taken", "size")
        .collect()
    )
    assert all(
        sampled_words == pytest.approx(target, rel=0.01)
        for _, target, sampled_words, _ in totals
    )
    assert sum(row.target for row in totals) == pytest.approx(
        sum(row[-1] for row in totals)
    )
