"""Tests that token shards round-trip the documents in an order determined only by the rows and the seed."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, edge_case_rows, generate_prose
from wellwatch.llm.ordering import assign_shuffled_offsets, permute
from wellwatch.llm.storage import atomic_write
from wellwatch.llm.token_shards import Layout, read_sequences, write_token_shards
from wellwatch.llm.tokenizer import Tokenizer, read_rank_file

ROWS = [
    *[(n, generate_prose(n * 7 + 1, n)) for n in range(40)],
    (40, "<|endoftext|>"),
    *edge_case_rows(),
]
SHARD_OPTIONS = {"sequence_length": 512, "sequences_per_shard": 300}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(read_rank_file())


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "with space"
    return (
        output_dir,
        write_token_shards(
            documents(spark, ROWS), str(output_dir), **SHARD_OPTIONS
        ).collect(),
    )


@given(st.integers(1, 3_000), st.text(max_size=5))
def test_permute_is_bijective(size, key):
    assert sorted(permute(np.arange(size), size, key)) == list(range(size))


def test_permute_decorrelates_adjacent_indices_and_depends_on_key():
    first, second = (permute(np.arange(10_000), 10**12, key) for key in "ab")
    assert (
        abs(np.corrcoef(first[1:], first[:-1])[0, 1]) < 0.05 and (first != second).all()
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab's1 \n\t.é\xa0\x85\u2003\u3000日🙂", min_size=1, max_size=30),
        min_size=1,
        max_size=5,
    )
)
def test_cached_encoding_matches_uncached_encoding(tokenizer, texts):
    expected = [
        [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_of_text]
        for text in texts
    ]
    assert tokenizer.encode(pa.array(["before", *texts])[1:]).to_pylist() == expected


def test_shuffled_offsets_are_contiguous_within_each_group(spark):
    df = spark.range(3_000).selectExpr(
        "id % 1000 AS id", "id % 2 AS side", "id % 5 + 1 AS size"
    )
    next_offsets = Counter()
    for row in (
        assign_shuffled_offsets(df, ["side"], ["id"], "size", seed=1)
        .orderBy("offset")
        .collect()
    ):
        assert row.offset == next_offsets[row.side]
        next_offsets[row.side] += row.size


def test_shards_decode_to_original_documents(written, tokenizer):
    output_dir, index = written
    sequences, tokens, doc_ids = list(read_sequences(str(output_dir))), [], []
    for row in sorted(index, key=lambda row: row.sequence):
        assert zlib.crc32(sequences[row.slot]) == row.crc32
        tokens += sequences[row.slot][: row.n_tokens].tolist()
        doc_ids += np.repeat(
            row.doc_ids, np.diff([*row.doc_starts, row.n_tokens])
        ).tolist()
    ends = np.flatnonzero(np.array(tokens) == tokenizer.end_of_text)
    spans = zip([0, *ends + 1], ends)
    decoded = [
        (doc_ids[end], tokenizer.encoding.decode(tokens[start:end]))
        for start, end in spans
    ]
    assert Counter(decoded) == Counter(row[:2] for row in ROWS if row[1])
    assert sorted(row.slot for row in index) == list(range(len(sequences)))


def test_reads_from_any_slot_or_byte_offset(written):
    output_dir, index = written
    sequences = np.array(list(read_sequences(str(output_dir))))
    shards = sorted(output_dir.glob("*.bin"))
    for slot in (1, 299, 300, 301, len(index) - 1, len(index)):
        assert np.array_equal(
            np.reshape(list(read_sequences(str(output_dir), slot)), (-1, 512)),
            sequences[slot:],
        )
    for row in index[::97]:
        assert np.array_equal(
            np.fromfile(shards[row.shard], "<u2", 512, offset=row.byte_offset),
            sequences[row.slot],
        )
    assert {shard.stat().st_size for shard in shards[:-1]} == {300 * 512 * 2}


def test_shard_bytes_are_independent_of_row_order_and_partitioning(
    spark, written, tmp_path
):
    write_token_shards(
        documents(spark, ROWS[::-1]).repartition(3),
        str(tmp_path / "again"),
        **SHARD_OPTIONS,
    )
    for shard in written[0].glob("*.bin"):
        assert (tmp_path / "again" / shard.name).read_bytes() == shard.read_bytes()


def test_rejects_existing_directory_and_writes_no_shards_for_empty_input(
    spark, tmp_path
):
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, []), str(tmp_path))
    assert write_token_shards(documents(spark, []), str(tmp_path / "new")).isEmpty()
    assert Layout.read(str(tmp_path / "new")).shards == 0


def test_failed_atomic_write_does_not_create_target_file(tmp_path):
    with pytest.raises(RuntimeError), atomic_write(str(tmp_path / "shard")) as file:
        file.write(b"half")
        raise RuntimeError("the executor is lost")
    assert not (tmp_path / "shard").exists()
