"""Exact Hamming-distance self-join of 64-bit fingerprints, using tiled comparison.

A tile is a bounded array of fingerprints with the same popcount. Two tiles are compared exhaustively
with NumPy's XOR and bit count. Tiles whose popcounts differ by more than the radius are skipped,
since none of their pairs can be within it.

To avoid quadratic work, fingerprints are hashed into buckets (the `shelf` column) of a fixed mean size before
tiling. Each fingerprint goes to several buckets, such that any two within the radius share at least one.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellwatch.operators.joins import lookup_join
from wellwatch.sources.workspace import materialize_as_table

FINGERPRINT_BITS = 64
TILE_SIZE = 1024

_TILES_PER_GROUP = 4
_MAX_BUFFERED_EDGES = 2**20


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) giving the same connected components as all `fingerprint` pairs within `radius`.

    Input fingerprints should be distinct. Each task reduces its pairs to a spanning forest, so a dense cluster
    yields few edges. Skewed buckets are split into many tiles, whose pairs are distributed across tasks.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"radius must be from 0 to {FINGERPRINT_BITS - 1}")
    count = fingerprints.count()
    bucket_size = _TILES_PER_GROUP * tile_size
    masks = _build_band_masks(radius, count / bucket_size)
    num_buckets = math.ceil(len(masks) * count / bucket_size) or 1
    fingerprint = F.col("fingerprint")
    bucket_ids = [
        F.pmod(F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask)), num_buckets)
        for mask in masks
    ]
    bucketed = fingerprints.select(
        fingerprint,
        F.bit_count(fingerprint).alias("ones"),
        F.explode(F.array_distinct(F.array(*bucket_ids))).alias("shelf"),
    )
    skewed_buckets = bucketed.groupBy("shelf", "ones").agg(
        F.ceil(F.count("*") / tile_size).alias("parts")
    )
    skewed_buckets = materialize_as_table(skewed_buckets.filter(F.col("parts") > 1))

    def add_tile_counts(df: DataFrame) -> DataFrame:
        return lookup_join(df, skewed_buckets, ["shelf", "ones"], "left").fillna(
            1, ["parts"]
        )

    tiles = (
        add_tile_counts(bucketed)
        .groupBy(
            "shelf", "ones", F.pmod(F.xxhash64(fingerprint), "parts").alias("part")
        )
        .agg(F.collect_list(fingerprint).alias("tile"))
    )
    target_popcounts = F.posexplode(F.sequence("ones", F.col("ones") + radius)).alias(
        "gap", "ones"
    )
    probe_tiles = add_tile_counts(
        tiles.select("shelf", "part", F.col("tile").alias("visitor"), target_popcounts)
    )
    first_part = F.when(F.col("gap") == 0, F.col("part")).otherwise(0)
    probes = probe_tiles.withColumn(
        "part", F.explode(F.sequence(first_part, F.col("parts") - 1))
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = [np.zeros((2, 0), np.int64)]
        num_buffered = 0
        for batch in batches:
            for probe, tile in zip(batch["visitor"], batch["tile"]):
                if (
                    close_pairs := find_close_pairs(
                        probe.values.to_numpy(), tile.values.to_numpy(), radius
                    )
                ).size:
                    edges.append(close_pairs)
                    num_buffered += close_pairs.shape[1]
                if num_buffered >= _MAX_BUFFERED_EDGES:
                    yield build_spanning_forest(np.hstack(edges))
                    edges, num_buffered = edges[:1], 0
        yield build_spanning_forest(np.hstack(edges))

    tile_pairs = probes.join(tiles.hint("merge"), ["shelf", "ones", "part"])
    return tile_pairs.select("visitor", "tile").mapInArrow(
        compare_tiles, "a bigint, b bigint"
    )


def find_close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return a (2, n) array of unequal fingerprint pairs, one from each tile, within Hamming distance `radius`."""
    distances = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
    rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
    pairs = np.stack([left[rows], right[columns]])
    return pairs[:, pairs[0] != pairs[1]]


def build_spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce `edges` to one edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"a": nodes[is_leaf], "b": nodes[roots[is_leaf]]})


def _build_band_masks(radius: int, min_cardinality: float) -> list[int]:
    """Build signed bit masks such that any two fingerprints within `radius` are equal under at least one.

    By the pigeonhole principle, at least `n` of `radius + n` bands match exactly. Uses the smallest `n` for
    which a mask has `min_cardinality` possible values.
    """
    bands_per_mask = next(
        n
        for n in range(1, FINGERPRINT_BITS)
        if 2 ** (FINGERPRINT_BITS * n / (radius + n)) >= min_cardinality
    )
    bands = [
        sum(1 << bit for bit in range(band, FINGERPRINT_BITS, radius + bands_per_mask))
        for band in range(radius + bands_per_mask)
    ]
    return (
        np.array(
            [sum(combo) for combo in combinations(bands, bands_per_mask)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )
