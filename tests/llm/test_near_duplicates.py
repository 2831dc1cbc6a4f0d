"""Tests that SimHash fingerprints and near-duplicate groups match a brute-force all-pairs reference."""

import random
import re
import string

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    edge_case_rows,
    generate_prose,
    words,
)
from wellwatch.llm import queries
from wellwatch.llm.corpus import read_table
from wellwatch.llm.hamming import find_hamming_edges
from wellwatch.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)


def reference_simhash(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_close_pairs(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


@given(st.text("aBÉé \t\n\x0b\x1c\xa0", max_size=40))
def test_simhash_matches_reference(text):
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


def test_simhash_bit_counts_do_not_overflow_on_long_text():
    assert simhash(b"one " * 70_000 + b"two " * 60_000) == simhash(b"one one one")


@pytest.mark.parametrize("radius, tile_size", [(0, 1024), (3, 1024), (3, 4), (11, 2)])
def test_tiled_search_matches_brute_force_components(spark, radius, tile_size):
    rng = random.Random(radius)
    values = [0, 2**63, 2**64 - 1]
    for _ in range(400):
        base = rng.choice(values) if rng.random() < 0.9 else rng.getrandbits(64)
        values.append(
            base
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1)))
        )
    signed_values = np.unique(np.array(values, np.uint64).view(np.int64)).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint bigint"
    )
    edges = find_hamming_edges(fingerprints_df, radius, tile_size).collect()
    assert reference_connected_components(
        signed_values, edges
    ) == reference_connected_components(
        signed_values, brute_force_close_pairs({v: v for v in signed_values}, radius)
    )


def test_edit_chain_groups_match_brute_force(spark):
    tokens, rows = words(600, 0), []
    for n in range(60):
        tokens[n * 10] = f"edit{n}"
        rows += [(100 - n, " ".join(tokens)), (200 + n, generate_prose(30, n // 2))]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    actual = collect_by_doc_id(
        find_near_duplicate_groups(documents(spark, rows), tile_size=3)
    )
    assert {
        n: row.component_id for n, row in actual.items()
    } == reference_connected_components(
        fingerprints, brute_force_close_pairs(fingerprints, 3)
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        *edge_case_rows(),
        (None, generate_prose(40, 906).upper().replace("É", "é")),
        (None, generate_prose(40, 905), None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        900,
        903,
        904,
        906,
        907,
    ]
    assert set(deduplicated_df.collect()) <= set(docs_df.collect())


def test_empty_input_produces_empty_output(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_tables):
    rows = read_table(spark, small_tables, "documents").collect()
    fingerprints = {row.doc_id: reference_simhash(row.text) for row in rows}
    component_ids = reference_connected_components(
        fingerprints, brute_force_close_pairs(fingerprints, 3)
    )
    expected = {
        (n, f"{value:016x}", component_ids[n]) for n, value in fingerprints.items()
    }
    assert (
        set(map(tuple, queries.near_duplicates(spark, small_tables).collect()))
        == expected
    )
