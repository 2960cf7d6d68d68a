"""NumPy and Arrow utilities for use inside Spark tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20


def hashes_to_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map hashes uniformly onto ``range(n_buckets)`` using their high bits, preserving sort order."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
        np.int64
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=dtype
    )
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of a string or binary array and each value's offset into it."""
    is_large_type = strings.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64 if is_large_type else np.int32)[
        strings.offset :
    ][: len(strings) + 1]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def concat_binary(values: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    """Concatenate the values of a binary column and reinterpret the bytes as ``dtype``."""
    return np.concatenate(
        [
            np.zeros(0, np.uint8),
            *(get_bytes_and_offsets(chunk)[0] for chunk in values.chunks),
        ]
    ).view(dtype)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build one Arrow list per segment. Spark has no unsigned types, so uint64 hashes are reinterpreted as int64."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(offsets.astype(np.int32), signed)


def slice_by_bytes(
    values: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` of a string or binary array to bound memory. Values are never split."""
    offsets = get_bytes_and_offsets(values)[1]
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + target_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each contains about ``target_bytes`` of data in ``column``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], target_bytes):
            yield batch[row_slice]


@dataclass(frozen=True)
class HashTable:
    """A read-only map from 64-bit hashes to non-negative integers, using linear probing over two flat arrays."""

    keys: np.ndarray
    values: np.ndarray
    homes: int

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray | None = None) -> "HashTable":
        """Build a table mapping distinct keys to ``values``, or to their indices by default."""
        order = np.argsort(keys)
        n_buckets = 3 * len(keys) + 1
        ranks = np.arange(len(keys))
        # In sorted order, each key takes its hash bucket or the slot after the previous key's, whichever is later.
        slots = (
            np.maximum.accumulate(hashes_to_buckets(keys[order], n_buckets) - ranks)
            + ranks
        )
        capacity = max(n_buckets, slots.max(initial=0) + 1) + 1
        table = cls(
            np.zeros(capacity, np.uint64), np.full(capacity, -1, np.int32), n_buckets
        )
        table.keys[slots], table.values[slots] = keys[order], (
            order if values is None else values[order]
        )
        return table

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Look up the value of each key, returning -1 for missing keys."""
        slots = hashes_to_buckets(keys, self.homes)
        results = self.values[slots]
        pending = np.flatnonzero((self.keys[slots] != keys) & (results >= 0))
        while len(pending):
            slots[pending] += 1
            probe_slots = slots[pending]
            results[pending] = self.values[probe_slots]
            pending = pending[
                (self.keys[probe_slots] != keys[pending]) & (results[pending] >= 0)
            ]
        return results
