"""Flat NumPy text buffers for vectorized processing of document batches."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

LINE_FEED = 0x0A
# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22

_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class Texts:
    """A UTF-8 buffer of concatenated texts, each followed by a line feed. Text `i` starts at `bounds[i]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Flatten an Arrow array of texts, treating nulls as empty strings."""
        empty, line_feed = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, line_feed
        )
        bounds = np.frombuffer(terminated.buffers()[1], np.int64, len(terminated) + 1)
        return cls(np.frombuffer(terminated.buffers()[2], np.uint8, bounds[-1]), bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def is_space(self) -> np.ndarray:
        """Return a boolean mask of ASCII whitespace bytes."""
        return (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))

    def line_bounds(self) -> np.ndarray:
        """Return the start offset of each line, followed by the end offset of the last line."""
        return np.concatenate([[0], np.flatnonzero(self.data == LINE_FEED) + 1])

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a position-independent 64-bit polynomial hash of each byte span."""
        mod_inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
        powers, inverse_powers = (
            np.full(len(self.data), base).cumprod()
            for base in (GOLDEN_RATIO_64, mod_inverse)
        )
        prefix_sums = np.cumulative_sum(self.data * powers, include_initial=True)
        return (
            (prefix_sums[ends] - prefix_sums[starts])
            * inverse_powers[starts]
            * GOLDEN_RATIO_64
        )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already sets a limit.

    By default an entire input split becomes one batch, and the executor and its Python worker hold several
    copies of it off-heap. Batch size does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_interval_indices(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the index of the `bounds` interval containing each position. Positions must be ascending."""
    return np.repeat(
        np.arange(len(bounds) - 1), np.diff(np.searchsorted(positions, bounds))
    )


def group_into_lists(
    values: pa.Array | np.ndarray, group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Group `values` into `num_groups` lists. Values must be sorted by group ID."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32), values
    )


def slices(texts: pa.Array, target_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices containing about `target_bytes` of text each. Individual texts are never split."""
    offsets = np.cumulative_sum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, include_initial=True
    )
    start = 0
    while start < len(texts):
        end = min(
            int(np.searchsorted(offsets, offsets[start] + target_bytes)), len(texts)
        )
        yield slice(start, end)
        start = end


def map_slices(
    func: Callable[..., pa.Array], texts: pa.Array, *extra_arrays: pa.Array
) -> pa.Array:
    """Apply `func` to `Texts` and the matching rows of `extra_arrays`, slice by slice to bound memory use."""
    results = [
        func(Texts.of(texts[row_slice]), *[array[row_slice] for array in extra_arrays])
        for row_slice in slices(texts)
    ]
    return pa.concat_arrays(results)
