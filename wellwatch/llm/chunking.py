"""Content-defined chunking of text using a Gear rolling hash.

A chunk starts at each line, and at the word with the minimum hash in each sliding window of `window_words`
words within a line. Boundaries therefore depend only on local content, so an insertion affects only nearby
ones. Unlike testing the hash against a mask, selecting the minimum also limits a chunk to `window_words` words.
"""

from dataclasses import dataclass

import numpy as np
import xxhash

from wellwatch.llm.batches import Texts, find_interval_indices

# Each step shifts the 16-bit hash left by one bit, so a byte no longer affects it after this many steps.
HASH_WINDOW = 16
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)

# Treat each character from U+3000 onward as a word, since most of those scripts do not use spaces.
_MIN_CJK_LEAD_BYTE = 0xE3


@dataclass(frozen=True)
class Chunks:
    """Chunks covering a `Texts` buffer: their `bounds`, plus each chunk's document index, digest and word count."""

    bounds: np.ndarray
    document: np.ndarray
    digests: np.ndarray
    words: np.ndarray


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + GEAR_TABLE[byte]` at each byte by repeatedly doubling the window."""
    hashes, window = GEAR_TABLE.take(data), 1
    while window < HASH_WINDOW:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes


def split_into_chunks(texts: Texts, window_words: int) -> Chunks:
    """Split texts into content-defined chunks.

    Each chunk's 64-bit digest excludes trailing whitespace. It includes the preceding bytes on the same line
    that were hashed to select its boundary, so that a chunk of one common word does not match by chance.
    """
    is_space = texts.is_space()
    line_bounds = texts.line_bounds()
    word_starts = np.flatnonzero(
        ~is_space & np.roll(is_space, 1) | (texts.data >= _MIN_CJK_LEAD_BYTE)
    )
    line_indices = find_interval_indices(word_starts, line_bounds)

    hash_crosses_line = word_starts - line_bounds[line_indices] < HASH_WINDOW
    hashes = np.where(
        hash_crosses_line,
        1 << 16,
        compute_gear_hashes(texts.data)[word_starts - 1].astype(np.int64),
    )
    sort_keys = hashes << 32 | word_starts
    num_windows = max(len(word_starts) - window_words + 1, 0)
    min_keys = sort_keys[:num_windows].copy()
    for shift in range(1, window_words):
        np.minimum(min_keys, sort_keys[shift : shift + num_windows], out=min_keys)

    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[line_bounds] = True
    is_boundary[
        min_keys[line_indices[:num_windows] == line_indices[window_words - 1 :]]
        & 0xFFFFFFFF
    ] = True
    bounds = np.flatnonzero(is_boundary)

    digest_starts = np.maximum(
        bounds[:-1] - HASH_WINDOW,
        line_bounds[find_interval_indices(bounds[:-1], line_bounds)],
    )
    contents = map(
        texts.data.tobytes().__getitem__,
        map(slice, digest_starts.tolist(), bounds[1:].tolist()),
    )
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(bytes.rstrip, contents)), np.uint64
    )
    word_counts = np.diff(np.searchsorted(word_starts, bounds))
    return Chunks(
        bounds,
        find_interval_indices(bounds[:-1], texts.bounds),
        digests.view(np.int64),
        word_counts,
    )
