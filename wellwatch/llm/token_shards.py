"""Write and read binary shards of token ids, stored in training order for sequential reads.

Documents are shuffled with a seed, terminated with the end-of-text token and concatenated. The resulting
stream is split into fixed-length sequences, and a keyed Feistel permutation assigns each sequence a global
slot. Shard `n` holds the n-th range of slots as little-endian ids with no header, so a slot's byte offset
can be computed directly and training can resume from any slot.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellwatch.llm.batches import slices
from wellwatch.llm.corpus import document_key
from wellwatch.llm.ordering import assign_shuffled_offsets, permute
from wellwatch.llm.storage import (
    resolve_filesystem,
    resolve_new_folder,
    open_stream,
    atomic_write,
)
from wellwatch.llm.tokenizer import Tokenizer, read_rank_file
from wellwatch.operators.frames import repartition_for_compute
from wellwatch.operators.joins import lookup_join, size_aware_join
from wellwatch.sources import files
from wellwatch.sources.workspace import materialize_as_table

_LAYOUT_FILE = "layout.json"
_SEGMENT_SCHEMA = (
    "slot bigint, sequence bigint, position bigint, doc_id bigint, tokens binary"
)
_INDEX_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "sequence": pa.int64(),
        "shard": pa.int64(),
        "byte_offset": pa.int64(),
        "n_tokens": pa.int64(),
        "crc32": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_starts": pa.list_(pa.int64()),
    }
)
_ROW_OVERHEAD_BYTES = 96


@dataclass(frozen=True)
class Layout:
    """Metadata needed to read a folder of shards. It is written last and doubles as the success marker."""

    sequences: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_of_text: int
    seed: int

    @classmethod
    def read(cls, folder: str) -> "Layout":
        """Read the layout of a fully written shard folder."""
        with open_stream(f"{folder}/{_LAYOUT_FILE}") as stream:
            return cls(**json.loads(stream.readline()))

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        """The number of shards."""
        return -(-self.sequences // self.sequences_per_shard)

    def address(self, slot: int) -> tuple[int, int]:
        """Return the shard number and byte offset of a slot."""
        shard, row = divmod(slot, self.sequences_per_shard)
        return shard, row * self.stride


def write_token_shards(
    documents: DataFrame,
    folder: str,
    rank_file: str | None = None,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Write the shards, their `index` table and their layout to a new `folder`, and return the index.

    The index has one row per sequence: `slot`, `sequence` (its number in the stream), `shard`,
    `byte_offset`, `n_tokens`, the `crc32` of its bytes, and its `doc_ids` with their start positions in
    `doc_starts`. The last sequence of the stream is padded with end-of-text tokens, which are excluded
    from `n_tokens`. The output bytes are deterministic for the same rows and arguments.

    Texts are tokenized in full twice, once to count tokens and once to write them, which avoids storing an
    intermediate copy of all tokens. Null and empty texts are skipped; if none remain, no shards are written.
    Duplicate rows are written once per occurrence, null ids are indexed as null, and other columns are
    ignored.
    """
    if sequence_length < 1 or sequences_per_shard < 1:
        raise ValueError("sequences and shards cannot be empty")
    spark = documents.sparkSession
    folder, ranks = resolve_new_folder(spark, folder), read_rank_file(rank_file)
    tokenizer = Tokenizer(ranks)
    ranks_broadcast = spark.sparkContext.broadcast({"ranks": ranks})

    @F.arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        encoded = _get_worker_tokenizer(ranks_broadcast).encode_slices(texts)
        return pa.concat_arrays([tokens.value_lengths() for _, tokens in encoded])

    texts_df = documents.select(
        document_key().alias("key"), F.col("doc_id").cast("bigint"), "text"
    )
    texts_df = texts_df.filter(F.col("text") != "")
    sizes_df = texts_df.select(
        "key",
        count_tokens_udf("text").alias("size"),
        F.octet_length("text").alias("bytes"),
    )
    sizes_df = materialize_as_table(
        sizes_df.groupBy(*sizes_df.columns).agg(F.count("*").alias("copies"))
    )
    total_tokens = (
        sizes_df.select(F.sum(F.col("size") * F.col("copies"))).first()[0] or 0
    )
    num_sequences = -(-total_tokens // sequence_length)
    dtype = tokenizer.dtype.str
    layout = Layout(
        num_sequences,
        sequence_length,
        sequences_per_shard,
        dtype,
        tokenizer.end_of_text,
        seed,
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, tokens in _get_worker_tokenizer(
                ranks_broadcast
            ).encode_slices(batch["text"]):
                yield _split_into_segments(batch[row_slice], tokens, layout)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in slices(batch["tokens"])
        )
        segments = (
            segment for sub_batch in sub_batches for segment in sub_batch.to_pylist()
        )
        for shard, shard_segments in groupby(
            segments, lambda segment: segment["slot"] // sequences_per_shard
        ):
            yield _write_shard(_shard_path(folder, shard), shard_segments, layout)

    schema = spark.createDataFrame(_INDEX_SCHEMA.empty_table()).schema
    shard_id = F.call_function("div", F.col("slot"), F.lit(sequences_per_shard)).cast(
        "int"
    )
    segments_df = _with_token_offsets(texts_df, sizes_df, seed).mapInArrow(
        tokenize_and_split, _SEGMENT_SCHEMA
    )
    sorted_df = segments_df.repartitionById(
        max(layout.shards, 1), shard_id
    ).sortWithinPartitions("slot", "position")
    sorted_df.mapInArrow(write_partition, schema).write.parquet(f"{folder}/index")
    files.write_marker(spark, f"{folder}/{_LAYOUT_FILE}", json.dumps(asdict(layout)))
    return spark.read.schema(schema).parquet(f"{folder}/index")


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `first_slot`. Does not require a Spark session."""
    layout = Layout.read(folder)
    first_shard, offset = layout.address(min(first_slot, layout.sequences))
    for shard in range(first_shard, layout.shards):
        file_system, fs_path = resolve_filesystem(_shard_path(folder, shard))
        with file_system.open_input_file(fs_path) as file:
            file.seek(offset if shard == first_shard else 0)
            while sequence := file.read(layout.stride):
                yield np.frombuffer(sequence, layout.dtype)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:07d}.bin"


def _get_worker_tokenizer(ranks_broadcast: Broadcast) -> Tokenizer:
    """Return the worker's tokenizer, cached on the broadcast value so its word cache persists across tasks."""
    if "tokenizer" not in ranks_broadcast.value:
        ranks_broadcast.value["tokenizer"] = Tokenizer(ranks_broadcast.value["ranks"])
    return ranks_broadcast.value["tokenizer"]


def _with_token_offsets(
    texts_df: DataFrame, sizes_df: DataFrame, seed: int
) -> DataFrame:
    """Return each row's `doc_id` and `text`, with the `offset` of its tokens in the stream."""
    copies_df = sizes_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    offsets_df = assign_shuffled_offsets(
        copies_df, [], ["key", "copy"], "size", seed
    ).select("key", "copies", "offset")
    offsets_df = materialize_as_table(offsets_df)
    is_duplicate = F.col("copies") > 1
    joined_df = size_aware_join(
        texts_df, offsets_df.filter(~is_duplicate).drop("copies"), ["key"]
    )

    # Duplicate rows share a join key, so deduplicate them and join the remaining row to all of the key's offsets.
    duplicates_df = sizes_df.filter(is_duplicate)
    if size_bytes := duplicates_df.select(
        F.sum(F.col("bytes").cast("bigint") + _ROW_OVERHEAD_BYTES)
    ).first()[0]:
        deduped_df = size_aware_join(
            texts_df, duplicates_df.select("key"), ["key"], "left_semi"
        ).dropDuplicates(["key"])
        duplicate_offsets_df = repartition_for_compute(
            offsets_df.filter(is_duplicate).drop("copies"), "offset"
        )
        joined_df = joined_df.unionByName(
            lookup_join(
                duplicate_offsets_df, deduped_df, ["key"], size_bound=size_bytes
            )
        )
    return joined_df.select("doc_id", "text", "offset")


def _split_into_segments(
    batch: pa.RecordBatch, tokens: pa.LargeListArray, layout: Layout
) -> pa.RecordBatch:
    """Split each document's tokens at sequence boundaries and assign each segment a slot and position."""
    length = layout.sequence_length
    bounds = tokens.offsets.to_numpy()
    offsets = batch["offset"].to_numpy()
    segment_counts = (offsets + np.diff(bounds) - 1) // length - offsets // length + 1
    doc_indices = np.repeat(np.arange(len(batch)), segment_counts)
    sequence_ids = (
        np.arange(len(doc_indices))
        + (offsets // length - segment_counts.cumsum() + segment_counts)[doc_indices]
    )
    starts = np.maximum(sequence_ids * length, offsets[doc_indices])

    token_ids = tokens.values.to_numpy().astype(layout.dtype, copy=False)
    byte_offsets = (
        np.append(starts + (bounds[:-1] - offsets)[doc_indices], bounds[-1])
        * token_ids.itemsize
    )
    content = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, *map(pa.py_buffer, (byte_offsets, token_ids))],
    )
    return pa.record_batch(
        {
            "slot": permute(sequence_ids, layout.sequences, str(layout.seed)),
            "sequence": sequence_ids,
            "position": starts % length,
            "doc_id": batch["doc_id"].take(doc_indices),
            "tokens": content.cast(pa.binary()),
        }
    )


def _write_shard(path: str, segments: Iterator[dict], layout: Layout) -> pa.RecordBatch:
    """Stream a shard's sorted segments to its file and return its index rows."""
    padding = np.full(layout.sequence_length, layout.end_of_text, layout.dtype)
    get_fields = itemgetter("sequence", "doc_id", "position", "tokens")
    index_rows = []
    with atomic_write(path) as file:
        for slot, slot_segments in groupby(segments, itemgetter("slot")):
            sequence_ids, doc_ids, doc_starts, segment_tokens = zip(
                *map(get_fields, slot_segments)
            )
            tokens = b"".join(segment_tokens)
            num_tokens = len(tokens) // padding.itemsize
            if (
                num_tokens != layout.sequence_length
                and sequence_ids[0] != layout.sequences - 1
            ):
                raise RuntimeError(
                    "the documents changed between measuring and placing them"
                )
            tokens += padding[num_tokens:].tobytes()
            file.write(tokens)
            index_rows.append(
                (
                    slot,
                    sequence_ids[0],
                    *layout.address(slot),
                    num_tokens,
                    zlib.crc32(tokens),
                    doc_ids,
                    doc_starts,
                )
            )
    return pa.record_batch(list(map(list, zip(*index_rows))), schema=_INDEX_SCHEMA)
