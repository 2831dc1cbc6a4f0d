"""Batched byte-level BPE tokenization using a public rank file."""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from wellwatch.llm.batches import slices

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes that cannot start a whitespace character. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_IS_NON_SPACE_LEAD_BYTE = bytes(
    0x20 < byte < 0x7F or 0xC2 < byte < 0xE1 or byte > 0xE3 for byte in range(256)
)
_SLICE_BYTES = 2**21
_WORD_CACHE_SIZE = 2**17


def read_rank_file(path: str | None = None) -> bytes:
    """Read a rank file, defaulting to `DEFAULT_RANK_FILE` in the `TOKENIZER_DIR` folder."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a rank file, or set TOKENIZER_DIR to the folder of {DEFAULT_RANK_FILE}"
        )
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    ).read_bytes()


class Tokenizer:
    """Encodes texts exactly as tiktoken does and appends `end_of_text`, the first unused id, to each.

    A space followed by a non-whitespace character always starts a new token. Texts are split into words at
    these boundaries, and BPE merges run only on words that are missing from a bounded cache.
    """

    def __init__(self, rank_data: bytes):
        fields = rank_data.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.end_of_text = max(ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_of_text < 2**16 else "<u4")
        self._token_bytes = np.zeros(self.end_of_text, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        self._words = pa.array([], pa.large_string())
        self._tokens = pa.array([], pa.large_list(pa.from_numpy_dtype(self.dtype)))

    def encode_slices(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, pa.LargeListArray]]:
        """Yield each row slice with its tokens, encoding a few megabytes at a time to bound memory use."""
        for row_slice in slices(texts, _SLICE_BYTES):
            yield row_slice, self.encode(texts[row_slice])

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text. Texts must not be null or empty."""
        words, word_offsets = _split_into_words(
            pa.concat_arrays([texts]).cast(pa.large_string())
        )
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        eot_entry = pa.array([[self.end_of_text]], self._tokens.type)
        lookup_table = pa.concat_arrays(
            [self._tokens, self._merge(dict_encoded.dictionary[num_cached:]), eot_entry]
        )
        # Cache the words seen first, since they tend to be the most frequent.
        self._words = dict_encoded.dictionary[:_WORD_CACHE_SIZE]
        self._tokens = lookup_table[: len(self._words)]

        tokens = lookup_table.take(
            np.insert(
                dict_encoded.indices.to_numpy()[num_cached:],
                word_offsets[1:],
                len(lookup_table) - 1,
            )
        )
        offsets = tokens.offsets.to_numpy()[word_offsets + np.arange(len(word_offsets))]
        return pa.LargeListArray.from_arrays(offsets, tokens.values)

    def _merge(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Return the token ids of each word. Words are encoded in runs, split only where a text starts."""
        data, bounds = _get_buffers(pa.concat_arrays([words]))
        run_bounds = np.union1d(
            np.setdiff1d(bounds, _find_word_starts(data), assume_unique=True), [0]
        )
        runs = [
            data[start:end].decode() for start, end in zip(run_bounds, run_bounds[1:])
        ]
        encoded = [
            self.encoding.encode_to_numpy(run, disallowed_special=()) for run in runs
        ]
        tokens = np.concatenate([np.zeros(0, np.uint32), *encoded])
        offsets = np.searchsorted(
            np.cumulative_sum(self._token_bytes[tokens], include_initial=True), bounds
        )
        return pa.LargeListArray.from_arrays(offsets, tokens.astype(self.dtype))


def _get_buffers(texts: pa.LargeStringArray) -> tuple[bytes, np.ndarray]:
    """Return the data and offset buffers of an array, which must not be a slice of another array."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)
    return texts.buffers()[2][: bounds[-1]].to_pybytes(), bounds


def _find_word_starts(data: bytes) -> np.ndarray:
    is_space = np.frombuffer(data, np.uint8) == 0x20
    return np.flatnonzero(
        is_space[:-1] & np.frombuffer(data.translate(_IS_NON_SPACE_LEAD_BYTE), bool)[1:]
    )


def _split_into_words(
    texts: pa.LargeStringArray,
) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Return all words, and the index of each text's first word followed by the total word count."""
    data, bounds = _get_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[bounds] = is_boundary[_find_word_starts(data)] = True
    word_bounds = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_bounds) - 1, pa.py_buffer(word_bounds), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_bounds, bounds)
