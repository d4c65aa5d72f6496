"""Helpers for processing a task's Arrow batches in size-limited chunks."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Vectorized text processing uses about 20x the input size in memory; this caps it at tens of MB.
MAX_BATCH_BYTES = 2 << 20

Batches = Iterable[pa.RecordBatch]


def split_batches(
    batches: Batches, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split into non-empty batches of at most ``max_bytes``. A single row may exceed the limit."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            midpoint = batch.num_rows // 2
            yield from split_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_bytes
            )
        elif batch.num_rows:
            yield batch


def groups(
    batches: Batches, key_col: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each key with an iterator of its batches. Rows must be sorted by the integer key."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key_col].to_numpy()
            for start, end in pairwise([*run_starts(keys).tolist(), len(keys)]):
                yield int(keys[start]), batch.slice(start, end - start)

    for key, runs in groupby(iter_runs(), itemgetter(0)):
        yield key, map(itemgetter(1), runs)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and offsets of a string or binary array. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert :func:`to_byte_buffer`. Offsets count elements of ``data``, regardless of dtype."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_binary_runs(
    items: pa.Array, offsets: np.ndarray, separator: bytes
) -> pa.Array:
    """Join the binary values between each pair of consecutive offsets with ``separator``."""
    runs = pa.LargeListArray.from_arrays(offsets, items)
    return pc.binary_join(runs, pa.scalar(separator, items.type))
