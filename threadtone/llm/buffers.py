"""Small NumPy and Arrow helpers for work inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or blobs laid end to end, and the offset of each, then their total."""
    blobs = values.cast(pa.large_binary())
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        blobs.offset : blobs.offset + len(blobs) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def blob_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One blob of raw bytes for each stretch of ``values`` between two offsets."""
    positions = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(positions),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Cut a column into stretches of at most ``max_bytes``; a longer text stands alone."""
    start, offsets = 0, flat_bytes(texts)[1]
    while start < len(texts):
        fitting = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        stop = max(fitting, start + 1)
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of one column, to bound the arrays that are made per byte."""
    for batch in batches:
        for rows in slice_by_bytes(batch[column], max_bytes):
            yield batch[rows]
    # The worker outlives this task, and would keep its peak memory while it waits for the next.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of these lengths starts when they are laid end to end, then their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of every range ``[start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    integers = np.repeat(starts - offsets[:-1], lengths)
    integers += np.arange(offsets[-1])
    return integers


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values start a run of equal ones."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def sort_key_value_pairs(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Two arrays of non-negative integers, sorted by key and then by value."""
    shift = int(values.max(initial=0)).bit_length()
    bits = int(keys.max(initial=0)).bit_length() + shift
    if bits > 63:
        order = np.lexsort((values, keys))
        return keys[order], values[order]
    both = np.left_shift(keys, shift, dtype=np.int64 if bits > 31 else np.int32)
    both |= values
    both.sort()
    both = both.astype(np.int64, copy=False)
    return both >> shift, np.bitwise_and(both, (1 << shift) - 1, out=both)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))
