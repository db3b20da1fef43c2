"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised over a task's buckets.

Multikey quicksort orders suffixes by their first few bytes, which resolves most of them. Groups
that are still tied share long prefixes and are sorted with blind tries, without comparing all pairs.

Both phases refine the same partition: ``order`` holds the suffix indices, and ``is_start`` marks
the first position of each group of tied suffixes.
"""

import numpy as np

from threadtone.llm.buffers import run_start_mask

SHALLOW_DEPTH = 16

_WORD_BYTES = 8


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes of ``data`` by bucket, then by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Returns the sorted indices and a mask
    marking each suffix that differs from its predecessor.
    """
    order = np.argsort(buckets)
    is_start = run_start_mask(buckets[order])
    shallow_depth = min(SHALLOW_DEPTH, depth - depth % _WORD_BYTES)
    _multikey_quicksort(data, starts, order, is_start, shallow_depth)
    if depth > shallow_depth:
        tails = np.lib.stride_tricks.sliding_window_view(
            data[shallow_depth:], depth - shallow_depth
        )
        _blind_tries(tails, starts, order, is_start)
    return order, is_start


def _multikey_quicksort(
    data: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    is_start: np.ndarray,
    max_depth: int,
) -> None:
    """Three-way partition each group on a pivot word. Only the equal partition advances a word."""
    words = np.ndarray(max(len(data) - _WORD_BYTES + 1, 0), ">u8", data, strides=1)
    rng = np.random.default_rng(0)
    depths = np.zeros(len(order), np.int16)
    slots = np.arange(len(order))
    while len(slots := _tied_slots(is_start, slots[depths[slots] < max_depth])):
        groups = np.cumsum(is_start[slots]) - 1
        group_starts = np.flatnonzero(is_start[slots])
        keys = words[starts[order[slots]] + depths[slots]].astype(np.uint64)
        pivots = keys[
            group_starts + rng.integers(np.diff(group_starts, append=len(slots)))
        ][groups]
        permutation = _split(
            order, is_start, slots, 3 * groups + (keys >= pivots) + (keys > pivots)
        )
        depths[slots[(keys == pivots)[permutation]]] += _WORD_BYTES


def _blind_tries(
    tails: np.ndarray, starts: np.ndarray, order: np.ndarray, is_start: np.ndarray
) -> None:
    """Sort each tied group by building its blind trie top-down, one level per pass.

    Each node skips the longest common prefix of its suffixes and branches on the next byte.
    Children are arranged in byte order, so the leaves end up sorted. A node with no bytes left to
    branch on is a leaf of equal suffixes.
    """
    slots = np.arange(len(order))
    while len(slots := _tied_slots(is_start, slots)):
        nodes = np.cumsum(is_start[slots]) - 1
        node_starts = np.flatnonzero(is_start[slots])
        suffixes = tails[starts[order[slots]]]
        width = suffixes.shape[1]
        mismatches = np.ones((len(slots), width + 1), bool)
        np.not_equal(suffixes, suffixes[node_starts[nodes]], out=mismatches[:, :width])
        lcp = np.minimum.reduceat(mismatches.argmax(axis=1), node_starts)[nodes]

        branching = np.flatnonzero(lcp < width)
        slots = slots[branching]
        _split(
            order,
            is_start,
            slots,
            256 * nodes[branching] + suffixes[branching, lcp[branching]],
        )


def _tied_slots(is_start: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Return the slots in groups of two or more. ``slots`` must cover complete groups."""
    start_mask = is_start[slots]
    return slots[~(start_mask & np.roll(start_mask, -1))]


def _split(
    order: np.ndarray,
    is_start: np.ndarray,
    slots: np.ndarray,
    partition_keys: np.ndarray,
) -> np.ndarray:
    permutation = np.argsort(partition_keys, kind="stable")
    order[slots] = order[slots[permutation]]
    is_start[slots] = run_start_mask(partition_keys[permutation])
    return permutation
