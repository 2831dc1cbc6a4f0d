"""Group and remove near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellwatch.llm.corpus import document_key, temp_column_name
from wellwatch.llm.hamming import FINGERPRINT_BITS, TILE_SIZE, find_hamming_edges
from wellwatch.operators.components import connected_components
from wellwatch.operators.joins import lookup_join
from wellwatch.sources.workspace import materialize_as_table

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3

_HASH_SEED = 42
# Bit counts are summed as uint16, so shingles are processed in batches of this size to avoid overflow.
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash, setting each bit that is set in over half the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Group near-duplicates, returning each row's `key`, `doc_id`, `fingerprint`, `component_id` and `is_first`.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and each connected component
    is a group. The document with the smallest id is the representative (`is_first`), and its id is `component_id`.

    Texts are not truncated. Null, empty and blank texts have fingerprint 0 and are linked like any other. Null
    ids sort last, so `component_id` is null only if every id in the group is null. Duplicate input rows produce
    duplicate output rows. Columns other than `doc_id` and `text` are ignored.
    """

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [simhash(text.as_py() or b"", shingle_words) for text in encoded],
            pa.int64(),
        )

    hashed_docs = documents.select(
        document_key().alias("key"), "doc_id", simhash_udf("text").alias("fingerprint")
    )
    hashed_docs = materialize_as_table(hashed_docs)
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    fingerprints = hashed_docs.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    )
    fingerprints = materialize_as_table(fingerprints)

    components = connected_components(
        find_hamming_edges(fingerprints.select("fingerprint"), max_distance, tile_size)
    )
    duplicates = (
        fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = materialize_as_table(
        duplicates.groupBy("component").agg(F.min("first").alias("first"))
    )
    group_lookup = lookup_join(
        duplicates.drop("first"), representatives, ["component"]
    ).drop("component")

    first_doc = F.coalesce("first", sort_key)
    return lookup_join(
        hashed_docs, materialize_as_table(group_lookup), ["fingerprint"], "left"
    ).select(
        *hashed_docs.columns,
        first_doc["doc_id"].alias("component_id"),
        (first_doc["key"] == F.col("key")).alias("is_first")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one representative document per `find_near_duplicate_groups` group, leaving all columns unchanged."""
    key_col = temp_column_name()
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    representative_keys = (
        groups.filter("is_first").select(F.col("key").alias(key_col)).distinct()
    )
    unique_docs = documents.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    return unique_docs.join(representative_keys, key_col, "left_semi").drop(key_col)
