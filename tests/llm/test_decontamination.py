"""Tests that contamination detection matches a brute-force window scan and keeps clean documents."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    edge_case_rows,
    generate_prose,
    uses_python_udf,
    words,
)
from wellwatch.llm import queries
from wellwatch.llm.corpus import read_table
from wellwatch.llm.decontamination import (
    HAMMING_RADIUS,
    WINDOW_WIDTHS,
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from wellwatch.llm.window_fingerprints import bigram_hashes, window_fingerprints

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
COMPILED_METHOD_BYTES = 8_000


def create_benchmark_df(spark, items):
    return spark.createDataFrame(
        [(*item, "mine") for item in items], "item_id bigint, text string, words string"
    )


def bitwise_majority(hashes):
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def get_shingles(tokens):
    return [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]


def brute_force_similarities(texts, items):
    """Return the maximum passage similarity for each (text, item) pair that shares a shingle."""
    item_freq = Counter(
        shingle for item in items for shingle in set(get_shingles(item))
    )
    max_similarity = {}
    for item_id, item in enumerate(items):
        item_shingles = get_shingles(item)
        squared_weights = {
            shingle: (1 + math.log(item_freq[shingle])) ** -2
            for shingle in item_shingles
        }
        for doc_id, text in enumerate(texts):
            if squared_weights.keys().isdisjoint(get_shingles(text)):
                continue
            for start in range(5 - len(item), len(text) - 4):
                passage = text[max(start, 0) : start + len(item)]
                passage_shingles = get_shingles(passage)
                is_aligned = any(
                    a == b
                    for a, b in zip(passage_shingles, item_shingles[max(-start, 0) :])
                )
                if is_aligned or len(passage) == min(len(item), len(text)):
                    dot_product, squared_norm = (
                        sum(
                            squared_weights.get(shingle, default)
                            for shingle in set(passage_shingles)
                        )
                        for default in (0, 1)
                    )
                    cosine = round(
                        dot_product
                        / math.sqrt(squared_norm * sum(squared_weights.values())),
                        9,
                    )
                    max_similarity[doc_id, item_id] = max(
                        max_similarity.get((doc_id, item_id), 0), cosine
                    )
    return max_similarity


def test_window_fingerprints_match_bitwise_majority_and_fit_jit_limit(spark):
    rng = random.Random(0)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(90)]
    widths = {*WINDOW_WIDTHS, 6, 10, 13, 17, 23, 30, 40, 60}
    rows = [("text", hashes, width) for width in widths]
    hashes_df = spark.createDataFrame(
        rows, "key string, hashes array<bigint>, width int"
    )
    windows_df = window_fingerprints(hashes_df, max(widths))
    assert {
        (row.width, row.start): row.fingerprint % 2**64 for row in windows_df.collect()
    } == {
        (width, start): bitwise_majority(hashes[start : start + width])
        for width in widths
        for start in range(len(hashes) - width + 1)
    }
    codegen = spark._jvm.PythonSQLUtils.explainString(
        windows_df._jdf.queryExecution(), "codegen"
    )
    method_sizes = [
        int(part.partition(";")[0]) for part in codegen.split("maxMethodCodeSize:")[1:]
    ]
    assert 0 < max(method_sizes) < COMPILED_METHOD_BYTES and not uses_python_udf(
        windows_df
    )


@pytest.mark.parametrize("broadcast_limit", [2**30, 0])
def test_detects_items_of_any_length_at_any_position(spark, broadcast_limit):
    items = {length: words(length, length) for length in [*range(5, 80), 300]}
    rows = [
        (
            length,
            f"{generate_prose(length % 17, -length - 1000)} “{' , '.join(item).upper()}” {generate_prose(length % 3, 7)}",
        )
        for length, item in items.items()
    ]
    benchmark_df = create_benchmark_df(
        spark, [(length, " ".join(item)) for length, item in items.items()]
    )
    matches_df = find_contamination(
        documents(spark, rows), benchmark_df, radius=3, broadcast_limit=broadcast_limit
    )
    assert sorted(map(tuple, matches_df.drop("key").collect())) == [
        (n, n, 1.0, n % 17, n) for n in items
    ]


def test_multi_pass_index_matches_single_pass(spark):
    items = {length: words(length, length) for length in range(5, 80)}
    edited_rows = [
        (n, " ".join([*words(n % 7, -n), *item[:-3], "edit", *item[-2:]]))
        for n, item in items.items()
    ]
    item_rows = [(length, " ".join(item)) for length, item in items.items()]
    docs_df = documents(
        spark, edited_rows + [(-length, text) for length, text in item_rows]
    )
    single_pass, multi_pass = (
        sorted(
            find_contamination(
                docs_df,
                create_benchmark_df(spark, item_rows),
                min_similarity=0,
                rows_per_pass=size,
            ).collect()
        )
        for size in (10**9, 25_000)
    )
    assert multi_pass == single_pass and len(single_pass) > len(items)


def test_edited_copy_detection_matches_brute_force(spark):
    # The items and their corrupted copies are synthetic. Some items overlap or contain repeated phrases.
    rng, texts = random.Random(0), []
    items = [words(length, length) for length in [*range(6, 60, 2), 150]]
    items += [words(20, 1) + words(length, 200 + length) for length in (3, 8, 20)] + [
        words(9, 2) * 3
    ]
    for item in items:
        for n in range(30):
            edited = list(item)
            for _ in range(1 + n % 2):
                pos, (n_deleted, n_inserted) = rng.randrange(len(edited)), rng.choice(
                    [(1, 1), (1, 0), (0, 1)]
                )
                edited[pos : pos + n_deleted] = ["edit"] * n_inserted
            edited = edited[pos:] + edited[:pos] if n % 10 == 0 else edited
            texts.append(
                words(rng.choice([0, n]), 300 + n)
                + edited
                + words(rng.choice([0, 9]), 400 + n)
            )
        texts += [
            item[len(item) // 4 :] + words(30, 500),
            words(30, 501) + item[: -len(item) // 4],
        ]
    expected = {
        pair: cosine
        for pair, cosine in brute_force_similarities(texts, items).items()
        if cosine >= 0.8
    }

    doc_rows, item_rows = (
        list(enumerate(map(" ".join, token_lists))) for token_lists in (texts, items)
    )
    matches = find_contamination(
        documents(spark, doc_rows), create_benchmark_df(spark, item_rows)
    ).collect()
    assert 300 < len(expected) < len(texts) and len(matches) == len(expected)
    assert {row[1:3]: row.similarity for row in matches} == pytest.approx(expected)


def test_index_finds_all_windows_within_hamming_radius(spark):
    # Each copy is a single edited window, so it can only be found by the Hamming radius search.
    item, width = words(51, 0), min(WINDOW_WIDTHS)
    copies = {n: [*item[n % 47 : n % 47 + width], f"edit{n}"] for n in range(470)}
    words_df = spark.createDataFrame(
        [(-1, item), *copies.items()], "n int, words array<string>"
    )
    hashes_by_id = dict(words_df.select("n", bigram_hashes("words")).collect())
    item_fingerprints = [
        bitwise_majority(hashes_by_id[-1][start : start + width])
        for start in range(len(item) - width)
    ]
    expected_ids = {
        n
        for n in copies
        if any(
            (bitwise_majority(hashes_by_id[n]) ^ fingerprint).bit_count()
            <= HAMMING_RADIUS
            for fingerprint in item_fingerprints
        )
    }

    docs_df = documents(spark, [(n, " ".join(tokens)) for n, tokens in copies.items()])
    matches_df = find_contamination(
        docs_df, create_benchmark_df(spark, [(1, " ".join(item))]), min_similarity=0
    )
    assert (
        10 < len(expected_ids) < 110
        and collect_by_doc_id(matches_df).keys() == expected_ids
    )


def test_cosine_similarity_downweights_shingles_shared_across_items(spark):
    common_prefix = words(44, 0)
    suffixes = [[f"end{seed}", *words(7, seed)] for seed in range(1, 11)]
    benchmark_df = create_benchmark_df(
        spark,
        [(n, " ".join(common_prefix + suffix)) for n, suffix in enumerate(suffixes)],
    )
    doc_prefix = words(11, 98) + common_prefix
    docs_df = documents(
        spark,
        [
            (1, " ".join(doc_prefix + suffixes[3])),
            (2, " ".join(doc_prefix + words(8, 99))),
        ],
    )
    similarity = {
        row[1:3]: row.similarity
        for row in find_contamination(docs_df, benchmark_df, min_similarity=0).collect()
    }
    shared_weight = 40 / (1 + math.log(10)) ** 2
    assert similarity[1, 3] == 1
    assert (
        similarity[1, 4]
        == similarity[2, 3]
        == pytest.approx(shared_weight / (shared_weight + 8))
    )


def test_handles_edge_case_documents_and_items(spark):
    item = generate_prose(25, 1)
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, item),
            (1, item),
            (2, item),
            (None, generate_prose(9, 2)),
            (3, None),
            (4, ""),
            (5, "ba"),
        ],
    )
    contaminated_rows = [
        (1, f"{generate_prose(100_000, 3)} {item}"),
        (None, item),
        (2, generate_prose(9, 2)),
        (2, generate_prose(9, 2)),
    ]
    docs_df = documents(spark, edge_case_rows() + contaminated_rows)
    matches_df = spark.createDataFrame(
        find_contamination(docs_df, benchmark_df).toArrow()
    )
    flagged = [tuple(row) for row in flag_contaminated(docs_df, matches_df).collect()]
    # Item 5 is a single word that appears in some of the texts.
    short_item_ids = [
        [5] * ("ba" in re.findall(r"\w+", (row[1] or "").lower()))
        for row in edge_case_rows() + contaminated_rows
    ]
    edge_cases = list(zip(edge_case_rows(), short_item_ids))
    assert flagged[: -len(contaminated_rows)] == [
        (row[0], bool(ids), ids, len(ids)) for row, ids in edge_cases
    ]
    contaminated_cases = zip(
        contaminated_rows,
        [[1, 2], [1, 2], [], []],
        short_item_ids[-len(contaminated_rows) :],
    )
    assert flagged[-len(contaminated_rows) :] == [
        (row[0], True, long_ids + ids, 1) for row, long_ids, ids in contaminated_cases
    ]
    clean_rows = [row for row, ids in edge_cases if not ids]
    assert (
        drop_contaminated(docs_df, matches_df).collect()
        == documents(spark, clean_rows).collect()
    )
    multiword_matches_df = matches_df.filter("n_words > 1")
    assert (
        drop_contaminated(docs_df, multiword_matches_df).collect()
        == documents(spark, edge_case_rows()).collect()
    )


def test_detects_short_and_cjk_items(spark):
    # The items and the surrounding texts are synthetic test data.
    items = [
        "Quonk",
        "blarg yorx",
        "Ba de fi?",
        "go hu ka le",
        "哪一口井的产量最高，为什么？",
        "井戸",
        "?!",
    ]
    texts = [
        "mi QUONK, quonk",
        "Blarg; yorx",
        "mi no ba de fi",
        "go hu ka le mi",
        "他问哪一口井的产量最高，为什么呢",
        "この井戸は深い",
        "quonks yorx blarg ba de mi fi go hu ka ?! 戸井",
    ]
    matches_df = find_contamination(
        documents(spark, list(enumerate(texts))),
        create_benchmark_df(spark, list(enumerate(items))),
    )
    expected_spans = enumerate([(1, 1), (0, 2), (2, 3), (0, 4), (2, 12), (2, 2)])
    assert sorted(map(tuple, matches_df.drop("key").collect())) == [
        (n, n, 1.0, *span) for n, span in expected_spans
    ]


def test_empty_input_produces_no_matches(spark):
    assert find_contamination(
        documents(spark, []), create_benchmark_df(spark, [(1, generate_prose(20, 1))])
    ).isEmpty()
    assert find_contamination(
        documents(spark, [(1, generate_prose(20, 1))]), create_benchmark_df(spark, [])
    ).isEmpty()


def test_query_flags_only_documents_containing_benchmark_items(spark, recorded_tables):
    items, docs = (
        read_table(spark, recorded_tables, name).collect()
        for name in ("benchmark", "documents")
    )
    expected = {
        row.doc_id: sorted(item.item_id for item in items if item.text in row.text)
        for row in docs
    }
    result_df = queries.benchmark_contamination(spark, recorded_tables)
    assert (
        any(expected.values())
        and dict(result_df.select("doc_id", "item_ids").collect()) == expected
    )
