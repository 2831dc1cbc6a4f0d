"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order, repeated for as many passes as its target needs,
and the resulting stream is split into blocks. Each shard's blocks are allocated to the sources with the highest
quotients, which gives integer per-shard quotas without accumulating rounding error. A seeded permutation then
selects the blocks that fill each quota. At most one document per source is truncated.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wellwatch.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from wellwatch.llm.corpus import document_key, temp_column_name, word_count
from wellwatch.llm.ordering import assign_shuffled_offsets, permute
from wellwatch.operators.frames import get_shuffle_partitions, repartition_for_compute
from wellwatch.operators.joins import lookup_join
from wellwatch.sources.workspace import materialize_as_table

MAX_SOURCES = 100_000
BLOCK_WORDS = 256

# For small budgets, the block size is reduced to yield roughly this many blocks.
_MIN_BLOCKS = 2**15
_SOURCE_ROW_BYTES = 64
_QUOTAS_SCHEMA = "shard bigint, name string, blocks bigint, before bigint, total bigint"


@dataclass(frozen=True)
class MixPlan:
    """A source mixing plan at three levels of granularity, from coarse to fine.

    - `quotas`: the number of `blocks` per `shard` and `source`.
    - `documents`: each input row's `key`, `doc_id`, `source` and `size`, its source's `source_size`
      and `target`, and the number of words `taken` from it, including repeats.
    - `pieces`: the document span (`first_word`, `n_words`) assigned to each `block` of a `shard`.
    """

    quotas: DataFrame
    documents: DataFrame
    pieces: DataFrame


def list_sources(documents: DataFrame) -> list[str | None]:
    """Return the distinct sources sorted by code point, with null last."""
    names = [
        row.source
        for row in _collect_source_rows(documents.select("source").distinct())
    ]
    return sorted(names, key=_source_sort_key)


def plan_source_mix(
    documents: DataFrame,
    weights: Mapping[str | None, float],
    budget_share: float = 1.0,
    max_passes: int = 3,
    block_words: int | None = None,
    blocks_per_shard: int = 2**13,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget_share` times the corpus word count, allocated across sources by `weights`.

    Each target is capped at `max_passes` times its source's size, and the excess is redistributed by weight.
    Targets are met to within about one block, which defaults to `BLOCK_WORDS` words, or fewer for a small
    budget. The plan is deterministic for the same rows and seed.

    Null is treated as a regular source, and sources without a weight are excluded. Null and blank texts have
    size 0 and are never selected. Each row counts as a separate document, even if it is a duplicate or has no id.
    Columns other than `doc_id`, `text` and `source` are ignored. More than `MAX_SOURCES` sources raise `ValueError`.
    """
    if not all(0 <= weight < np.inf for weight in [budget_share, *weights.values()]):
        raise ValueError("weights and the budget must be finite and not negative")
    source = F.col("source").cast("string")
    # JSON-encode the source to get a null-safe join key.
    source_key = F.to_json(F.array(source)).alias("name")
    key = document_key("source").alias("key")
    size = word_count().alias("size")
    doc_sizes = materialize_as_table(
        documents.select(key, "doc_id", source, source_key, size)
    )
    source_totals = _collect_source_rows(
        doc_sizes.groupBy("source", "name").agg(F.sum("size").alias("size"))
    )
    source_totals.sort(key=lambda row: _source_sort_key(row.source))

    source_sizes = np.array([row.size for row in source_totals], np.int64)
    source_weights = np.array(
        [weights.get(row.source, 0) for row in source_totals], np.float64
    )
    max_words = max_passes * source_sizes
    targets = allocate_capped_shares(
        budget_share * source_sizes.sum(), source_weights, max_words
    )
    block_words = block_words or int(
        np.clip(targets.sum() // _MIN_BLOCKS, 1, BLOCK_WORDS)
    )
    max_blocks = -(-max_words // block_words)
    # A capped source requests all its blocks, including the final partial one.
    target_blocks = np.where(targets >= max_words, max_blocks, targets / block_words)
    num_blocks = round(target_blocks.sum())
    sources = pa.table(
        {
            "name": pa.array([row.name for row in source_totals], pa.string()),
            "source_size": source_sizes,
            "target": targets,
            "stream_size": np.minimum(
                apportion_sainte_lague(target_blocks, num_blocks, max_blocks)
                * block_words,
                max_words,
            ),
        }
    )

    quotas = _compute_shard_quotas(
        doc_sizes,
        sources["name"].combine_chunks(),
        target_blocks,
        max_blocks,
        num_blocks,
        blocks_per_shard,
    )
    doc_offsets = materialize_as_table(
        assign_shuffled_offsets(doc_sizes, ["name"], ["key"], "size", seed)
    )
    size_bound = sources.nbytes + _SOURCE_ROW_BYTES * (len(sources) + 1)
    doc_offsets = lookup_join(
        doc_offsets,
        documents.sparkSession.createDataFrame(sources),
        ["name"],
        size_bound=size_bound,
    )
    pieces = _split_into_blocks(doc_offsets, block_words).join(
        _select_blocks(quotas, seed), ["name", "block"]
    )

    # Include the offset to distinguish duplicate rows, which share a key.
    selected_counts = pieces.groupBy("key", "offset").agg(
        F.sum("n_words").alias("taken")
    )
    per_document = doc_offsets.join(selected_counts, ["key", "offset"], "left").fillna(
        0, ["taken"]
    )
    return MixPlan(
        quotas.select(
            "shard", F.from_json("name", "array<string>")[0].alias("source"), "blocks"
        ),
        per_document.select(
            "key", "doc_id", "source", "size", "source_size", "target", "taken"
        ),
        pieces.select(
            "shard", "source", "block", "key", "doc_id", "first_word", "n_words"
        ),
    )


def apply_mix_plan(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Resample `documents`, emitting each row as many times as `plan` selects it.

    A partially selected row is truncated after its last selected word, and its `n_chars` is updated if
    that column exists. All other columns are unchanged.
    """
    key_col, size_col, taken_col, offset_col = (temp_column_name() for _ in range(4))
    selected = plan.documents.filter(F.col("taken") > 0).groupBy(
        F.col("key").alias(key_col)
    )
    selected = selected.agg(
        F.max("size").alias(size_col), F.sum("taken").alias(taken_col)
    )
    unique_docs = documents.withColumn(key_col, document_key("source")).dropDuplicates(
        [key_col]
    )
    copy_offsets = F.sequence(F.lit(0), F.col(taken_col) - 1, size_col)
    copies = unique_docs.join(selected, key_col).withColumn(
        offset_col, F.explode(copy_offsets)
    )

    remaining_words = F.col(taken_col) - F.col(offset_col)
    prefix = F.regexp_substr(
        "text", F.format_string(r"\A(?:\s*+\S++){%d}+", remaining_words)
    )
    truncated = {"text": prefix, "n_chars": F.length(prefix)}
    updates = {
        name: F.when(
            remaining_words < F.col(size_col),
            value.cast(documents.schema[name].dataType),
        ).otherwise(F.col(name))
        for name, value in truncated.items()
        if name in documents.columns
    }
    return copies.withColumns(updates).drop(key_col, size_col, taken_col, offset_col)


def _source_sort_key(source: str | None) -> tuple[bool, str]:
    return source is None, source or ""


def _collect_source_rows(df: DataFrame) -> list[Row]:
    rows = df.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; group them before mixing"
        )
    return rows


def _compute_shard_quotas(
    df: DataFrame,
    names: pa.Array,
    target_blocks: np.ndarray,
    max_blocks: np.ndarray,
    num_blocks: int,
    blocks_per_shard: int,
) -> DataFrame:
    """Compute `blocks` per shard and source, with the count in earlier shards (`before`) and the source's `total`."""
    totals = apportion_sainte_lague(target_blocks, num_blocks, max_blocks)

    def apportion_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                prior_blocks = apportion_sainte_lague(
                    target_blocks, shard * blocks_per_shard, max_blocks
                )
                blocks = (
                    apportion_sainte_lague(
                        target_blocks,
                        min((shard + 1) * blocks_per_shard, num_blocks),
                        max_blocks,
                    )
                    - prior_blocks
                )
                columns = [
                    np.full(len(names), shard),
                    names,
                    blocks,
                    prior_blocks,
                    totals,
                ]
                quotas = pa.record_batch(
                    columns, ["shard", "name", "blocks", "before", "total"]
                )
                yield quotas.filter(blocks > 0)

    num_shards = -(-num_blocks // blocks_per_shard)
    shards = df.sparkSession.range(
        num_shards, numPartitions=max(min(num_shards, get_shuffle_partitions(df)), 1)
    )
    return shards.mapInArrow(apportion_shards, _QUOTAS_SCHEMA)


def _select_blocks(quotas: DataFrame, seed: int) -> DataFrame:
    """Fill each quota with the next blocks from a seeded permutation of its source's blocks."""

    def fill_quotas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for quota in batch.to_pylist():
                positions = quota["before"] + np.arange(quota["blocks"])
                columns = {
                    name: pa.repeat(quota[name], len(positions))
                    for name in ("shard", "name")
                }
                block_ids = permute(
                    positions, quota["total"], f"{seed}/{quota['name']}"
                )
                yield pa.record_batch({**columns, "block": block_ids})

    # Repartition first: two Python operators in one task would keep two workers per core until the application ends.
    return repartition_for_compute(quotas, "shard").mapInArrow(
        fill_quotas, "shard bigint, name string, block bigint"
    )


def _split_into_blocks(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Explode each document into one row per block it overlaps in its source's stream, across all passes."""
    size, start, block, stream_size = (
        F.col(name) for name in ("size", "start", "block", "stream_size")
    )
    included_docs = doc_offsets.filter((size > 0) & (F.col("offset") < stream_size))
    copies = included_docs.withColumn(
        "start", F.explode(F.sequence("offset", stream_size - 1, "source_size"))
    )
    end = F.least(start + size, stream_size)
    first_block, last_block = (
        F.call_function("div", pos, F.lit(block_words)) for pos in (start, end - 1)
    )
    piece_start = F.greatest(start, block * block_words)
    return copies.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    ).withColumns(
        {
            "first_word": piece_start - start,
            "n_words": F.least(end, (block + 1) * block_words) - piece_start,
        }
    )
