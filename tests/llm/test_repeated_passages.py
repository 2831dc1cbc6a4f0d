"""Tests that chunking is stable under insertions and passage deduplication keeps the first occurrence."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    edge_case_rows,
    generate_prose,
    words,
)
from wellwatch.llm.batches import Texts, find_true_runs
from wellwatch.llm.chunking import GEAR_TABLE, split_into_chunks, compute_gear_hashes
from wellwatch.llm.repeated_passages import (
    CHUNK_RADIUS,
    MIN_RUN_WORDS,
    remove_repeated_passages,
    min_guaranteed_match_words,
)

short_words = st.text("abé", min_size=1, max_size=3)


def chunk_texts(*texts):
    return split_into_chunks(Texts.of(pa.array(texts)), CHUNK_RADIUS)


def test_gear_hashes_match_reference_rolling_hash():
    data = np.frombuffer(generate_prose(40, 0).encode(), np.uint8)
    state = 0
    expected = []
    for byte in data:
        expected.append(state := (2 * state + int(GEAR_TABLE[byte])) % 2**16)
    assert compute_gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    text = words(2_000, 0)
    before = chunk_texts(" ".join(text))
    after = chunk_texts(" ".join([*text[:700], "inserted", *text[700:]]))
    assert len(set(before.digests) - set(after.digests)) <= 4
    assert before.words.max() <= CHUNK_RADIUS and len(set(before.words)) > 3


def test_chunks_are_independent_of_other_documents_in_batch():
    batch_chunks = chunk_texts(generate_prose(33, 1), generate_prose(90, 2), None)
    assert (
        batch_chunks.digests[batch_chunks.document == 1].tolist()
        == chunk_texts(generate_prose(90, 2)).digests.tolist()
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(short_words, st.sampled_from([" "] * 20 + ["\n"])),
        min_size=50,
        max_size=50,
    ),
    st.lists(st.lists(short_words, max_size=20).map(" ".join), min_size=4, max_size=4),
)
def test_fifty_word_passage_meets_min_run_length_in_any_context(passage, contexts):
    assert min_guaranteed_match_words() <= 50
    shared_text = "".join(word + separator for word, separator in passage)
    first, second = (
        chunk_texts(f"{left} {shared_text}{right}")
        for left, right in (contexts[:2], contexts[2:])
    )
    matching_runs = zip(*find_true_runs(np.isin(second.digests, first.digests)))
    assert (
        max(second.words[start:end].sum() for start, end in matching_runs)
        >= MIN_RUN_WORDS
    )


def test_keeps_repeated_passage_only_in_first_document(spark):
    passage = " ".join(words(80, 0))
    phrase = " ".join(words(15, 1))
    contexts = {
        n: (" ".join(words(20 + n, 100 + n)), " ".join(words(30, 200 + n)))
        for n in range(40)
    }
    texts = {
        n: f"{left} {passage} {right}\n{phrase}"
        for n, (left, right) in contexts.items()
    }
    result = collect_by_doc_id(
        remove_repeated_passages(documents(spark, list(texts.items())[::-1]))
    )
    assert result[0].text == texts[0] and not result[0].removed_spans
    for n in range(1, 40):
        ((start, end),), original = result[n].removed_spans, texts[n].encode()
        assert result[n].text.encode() == original[:start] + original[end:]
        assert (result[n].removed_bytes, result[n].removed_words) == (
            end - start,
            len(original[start:end].split()),
        )
        assert (
            original[start:end].decode().strip() in passage
            and result[n].removed_words >= 60
        )


def test_deduplicates_exact_copies_intra_document_repeats_and_cjk_text(spark):
    line = " ".join(words(60, 0))
    ideographs = "".join(chr(0x4E00 + n * n % 9_973) for n in range(200))
    rows = [
        (1, generate_prose(90, 1)),
        (2, generate_prose(90, 1)),
        (3, f"{line}\nBetween.\n{line}\nEnd."),
        (4, ideographs),
    ]
    result = collect_by_doc_id(
        remove_repeated_passages(
            documents(spark, [*rows, (5, f"前書き{ideographs}後書き")])
        )
    )
    assert [result[n].text for n in (1, 2, 3, 4)] == [
        generate_prose(90, 1),
        "",
        f"{line}\nBetween.\nEnd.",
        ideographs,
    ]
    assert result[5].removed_words >= 180 and result[5].text.startswith("前書き")


def test_edge_case_rows_are_unchanged(spark):
    result_df = remove_repeated_passages(documents(spark, edge_case_rows())).select(
        "doc_id", "text", "removed_bytes"
    )
    assert sorted(map(repr, map(tuple, result_df.collect()))) == sorted(
        repr((*row[:2], 0)) for row in edge_case_rows()
    )
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
