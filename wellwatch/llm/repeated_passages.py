"""Passage-level deduplication: remove runs of content-defined chunks whose digests were already seen."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellwatch.llm.batches import (
    GOLDEN_RATIO_64,
    Texts,
    group_into_lists,
    map_slices,
    slices,
)
from wellwatch.llm.chunking import HASH_WINDOW, Chunks, split_into_chunks

CHUNK_RADIUS = 6
MIN_RUN_WORDS = 31

_RESULT_FIELDS = {
    "text": "string",
    "removed_words": "bigint",
    "removed_bytes": "bigint",
    "removed_spans": "array<struct<start: bigint, end: bigint>>",
}


def min_guaranteed_match_words(
    radius: int = CHUNK_RADIUS, min_run_words: int = MIN_RUN_WORDS
) -> int:
    """Return the minimum length in words at which a duplicate passage is detected regardless of position.

    Copies of a passage are chunked identically, except within the hash window at the start and one chunk
    at either end.
    """
    return min_run_words + HASH_WINDOW // 2 + 2 * radius - 1


def remove_repeated_passages(
    documents: DataFrame, radius: int = CHUNK_RADIUS, min_run_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Remove duplicate passages from each document.

    Returns `doc_id`, the remaining `text`, `removed_words`, `removed_bytes` and `removed_spans` per row.

    A chunk is a duplicate if its digest occurs in a document with a smaller id, or earlier in the same
    document. Consecutive duplicates are removed if they total at least `min_run_words` words, which
    preserves common phrases. The first occurrence of every chunk is kept. Spans are end-exclusive byte
    offsets into the original UTF-8 text.

    Texts are not truncated. Null and empty texts are unchanged, and a full copy of a long enough text
    becomes empty. Rows that share an id are not deduplicated against each other, and a row with a null id
    is only deduplicated against itself. Columns other than `doc_id` and `text` are ignored.
    """
    docs_df = documents.select(F.col("doc_id").cast("bigint"), "text")

    def deduplicate_slice(texts: Texts, known_digests: pa.Array) -> pa.Array:
        chunks = split_into_chunks(texts, radius)
        return _remove_duplicate_runs(
            texts, chunks, _is_duplicate_chunk(chunks, known_digests), min_run_words
        )

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_FIELDS.items())
    )
    def deduplicate_udf(texts: pa.Array, known_digests: pa.Array) -> pa.Array:
        return map_slices(deduplicate_slice, texts, known_digests)

    return (
        docs_df.join(_find_known_digests(docs_df, radius), "doc_id", "left")
        .withColumns(
            {
                "has_text": F.col("text").isNotNull(),
                "cleaned": deduplicate_udf("text", "known"),
            }
        )
        .select("doc_id", "has_text", "cleaned.*")
        .withColumn("text", F.when(F.col("has_text"), F.col("text")))
        .drop("has_text")
    )


def _find_known_digests(docs_df: DataFrame, radius: int) -> DataFrame:
    """For each `doc_id`, collect as `known` the chunk digests that also occur in documents with smaller ids.

    Duplicates are resolved within each batch first to limit skew: even a chunk that occurs in every
    document sends only one row per batch to its digest's window partition.
    """

    def extract_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, doc_ids = [], []
            for row_slice in slices(batch["text"]):
                chunks = split_into_chunks(Texts.of(batch["text"][row_slice]), radius)
                digests.append(chunks.digests)
                doc_ids.append(batch["doc_id"][row_slice].to_numpy()[chunks.document])
            digests = np.concatenate(digests)
            doc_ids = np.concatenate(doc_ids)
            sort_order = np.argsort(doc_ids, kind="stable")
            digests = digests[sort_order]
            doc_ids = doc_ids[sort_order]
            records = pa.record_batch(
                {
                    "digest": digests,
                    "doc_id": doc_ids,
                    "beaten": _is_duplicate_key(digests),
                }
            )
            yield records.filter(
                ~_is_duplicate_key(_document_digest_keys(doc_ids, digests))
            )

    digests_df = docs_df.dropna().mapInArrow(
        extract_digests, "digest bigint, doc_id bigint, beaten boolean"
    )
    window = Window.partitionBy(
        F.when(F.col("beaten"), F.col("doc_id")).otherwise(F.col("digest"))
    )
    return (
        digests_df.withColumn(
            "winner", F.min(F.when(~F.col("beaten"), F.col("doc_id"))).over(window)
        )
        .filter(F.col("beaten") | (F.col("doc_id") > F.col("winner")))
        .groupBy("doc_id")
        .agg(F.collect_set("digest").alias("known"))
    )


def _document_digest_keys(documents: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Combine each (document, digest) pair into a single 64-bit key."""
    return digests.view(np.uint64) + documents.astype(np.uint64) * GOLDEN_RATIO_64


def _is_duplicate_key(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that already occurred earlier in the array."""
    # Dictionary codes follow first-seen order, so a key is new exactly when its code exceeds all earlier ones.
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _is_duplicate_chunk(chunks: Chunks, known_digests: pa.ListArray) -> np.ndarray:
    known_keys = _document_digest_keys(
        known_digests.value_parent_indices().to_numpy(),
        known_digests.flatten().to_numpy(),
    )
    chunk_keys = _document_digest_keys(chunks.document, chunks.digests)
    return _is_duplicate_key(np.concatenate([known_keys, chunk_keys]))[
        len(known_keys) :
    ]


def _remove_duplicate_runs(
    texts: Texts, chunks: Chunks, is_duplicate: np.ndarray, min_run_words: int
) -> pa.StructArray:
    """Remove runs of duplicate chunks with at least `min_run_words` words and return the `_RESULT_FIELDS`."""
    run_starts = np.flatnonzero(np.diff(2 * chunks.document + is_duplicate, prepend=-1))
    run_words = np.add.reduceat(chunks.words, run_starts)
    is_removed = is_duplicate[run_starts] & (run_words >= min_run_words)
    bounds = chunks.bounds[np.append(run_starts, len(is_duplicate))]
    doc_indices = chunks.document[run_starts[is_removed]]
    text_ends = texts.bounds[1:] - 1
    starts = bounds[:-1][is_removed]
    ends = np.minimum(bounds[1:][is_removed], text_ends[doc_indices])

    keep_mask = np.repeat(~is_removed, np.diff(bounds))
    keep_mask[text_ends] = False
    removed_words, removed_bytes = (
        np.bincount(doc_indices, counts, len(texts)).astype(np.int64)
        for counts in (run_words[is_removed], ends - starts)
    )
    offsets = np.cumulative_sum(
        np.diff(texts.bounds) - 1 - removed_bytes, include_initial=True, dtype=np.int32
    )
    remaining = pa.StringArray.from_buffers(
        len(texts), *map(pa.py_buffer, (offsets, texts.data[keep_mask]))
    )
    text_starts = texts.bounds[doc_indices]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    fields = [
        remaining,
        removed_words,
        removed_bytes,
        group_into_lists(spans, doc_indices, len(texts)),
    ]
    return pa.StructArray.from_arrays(fields, list(_RESULT_FIELDS))
