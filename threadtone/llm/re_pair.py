"""Re-Pair (Larsson and Moffat, 2000): repeatedly replace the most frequent adjacent symbol pair.

Every pair frequent enough to justify a rule is indexed with its count and positions. A replacement
decrements the counts of the two pairs it breaks, and only newly formed pairs are counted. The cost
of a pass therefore scales with the number of replacements, not the sequence length.

Each pass selects all pairs whose current count exceeds half the maximum. Where occurrences overlap,
the more frequent pair takes priority, as it would under sequential replacement. A pair that drops
below the threshold as a result is deferred to a later pass.
"""

import numpy as np

from threadtone.llm.buffers import (
    mix64,
    concat_ranges,
    run_start_mask,
    sort_key_value_pairs,
)

# Each use of a rule saves one symbol, while storing the rule costs two symbols and its length.
MIN_COUNT = 3

# Sentinel pair ids: a pair too rare to index, and a position inside a symbol.
_RARE, _INSIDE = 0, -1


def replace_pairs(
    ids: np.ndarray, n_terminals: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace pairs until none occurs ``MIN_COUNT`` times.

    Return the remaining symbols, the rules and the expanded length of every symbol. Rule ids start
    at ``n_terminals``, and each rule references only earlier symbols.
    """
    sequence = _Sequence(ids, n_terminals)
    rules = [np.empty((0, 2), np.int64)]
    while len(pair_ids := sequence.commonest_pairs()):
        rules.append(sequence.replace(pair_ids))
    return sequence.symbols(), np.concatenate(rules), sequence.lengths


class _Sequence:
    """A symbol sequence stored at the positions of the original ids, with an index of its pairs.

    Each symbol is written at the first and last position it spans, and a pair's position is the
    start of its second symbol. Both symbols can therefore be read next to that position, and their
    lengths give the positions of the adjacent pairs.
    """

    def __init__(self, ids: np.ndarray, n_terminals: int) -> None:
        self.lengths = np.ones(n_terminals, np.int32)
        self._written = ids.astype(np.int32)
        self._pair_at = np.zeros(len(ids) + 1, np.int32)

        # ``_places[_bounds[n] : _bounds[n + 1]]`` holds pair n's positions when it was indexed.
        self._places = np.empty(3 * len(ids), np.int32)
        self._bounds, self._counts = np.zeros((2, len(ids) + 2), np.int64)
        self._halves = np.empty((2, len(ids) + 2), np.int32)
        self._listed = 1
        self._index(np.arange(1, len(ids)), self._written[:-1], self._written[1:])

    def symbols(self) -> np.ndarray:
        return self._written.compress(self._pair_at[:-1] != _INSIDE)

    def commonest_pairs(self) -> np.ndarray:
        """Return the next pass's pair ids, most frequent first.

        Ties are broken by hash to keep the grammar shallow.
        """
        pair_ids = np.flatnonzero(_is_near_max_count(self._counts[: self._listed]))
        return pair_ids[
            np.argsort(
                (mix64(pair_ids) >> 32).view(np.int64) - (self._counts[pair_ids] << 32)
            )
        ]

    def replace(self, pair_ids: np.ndarray) -> np.ndarray:
        """Replace the pairs that stay frequent after resolving overlaps, and return their rules."""
        pair_symbols = self._halves[:, pair_ids]
        left_lengths, right_lengths = self.lengths[pair_symbols]
        positions, ranks = self._occurrences(pair_ids, right_lengths)
        is_selected = _select_non_overlapping(
            ranks, np.diff(positions) == right_lengths.take(ranks[:-1])
        )
        selected_counts = np.bincount(
            ranks.compress(is_selected), minlength=len(pair_ids)
        )
        is_frequent = _is_near_max_count(selected_counts)
        to_replace = np.flatnonzero(is_selected & is_frequent.take(ranks))
        positions = positions.take(to_replace)
        ranks = ranks.take(to_replace)

        starts = positions - left_lengths.take(ranks)
        ends = positions + right_lengths.take(ranks)
        symbols = (len(self.lengths) - 1 + np.cumsum(is_frequent, dtype=np.int32)).take(
            ranks
        )
        self._written[starts] = self._written[ends - 1] = symbols
        self.lengths = np.concatenate(
            [self.lengths, (left_lengths + right_lengths)[is_frequent]]
        )
        self._counts[pair_ids] -= selected_counts * is_frequent
        self._pair_at[positions] = _INSIDE

        # Adjacent replacements share a boundary; count it once, as the end of the first.
        boundaries = np.concatenate(
            [ends, starts[:1], starts[1:].compress(starts[1:] != ends[:-1])]
        )
        broken_pairs = self._pair_at.take(boundaries)
        np.subtract.at(self._counts, broken_pairs, 1)
        # A new pair can be frequent only if the pair it replaces was frequent.
        to_reindex = boundaries.compress(broken_pairs != _RARE)
        self._pair_at[to_reindex] = _RARE
        self._index(
            to_reindex,
            self._written.take(to_reindex - 1),
            self._written.take(to_reindex),
        )
        return pair_symbols.T[is_frequent]

    def _occurrences(
        self, pair_ids: np.ndarray, right_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted positions where the pairs still occur, and the pair's rank at each."""
        sizes = self._bounds[pair_ids + 1] - self._bounds[pair_ids]
        indexed = self._places.take(concat_ranges(self._bounds[pair_ids], sizes))
        valid = np.flatnonzero(
            self._pair_at.take(indexed) == np.repeat(pair_ids, sizes)
        )
        ranks = np.repeat(np.arange(len(pair_ids), dtype=np.int32), sizes)
        positions, ranks = sort_key_value_pairs(indexed.take(valid), ranks.take(valid))

        # In a run of identical symbols, only every other pair can be replaced.
        repeats = np.flatnonzero(ranks[1:] == ranks[:-1])
        repeats = repeats[
            positions[repeats] + right_lengths[ranks[repeats]] == positions[repeats + 1]
        ]
        run_starts = np.maximum.accumulate(
            repeats * run_start_mask(repeats - np.arange(len(repeats)))
        )
        overlapping = repeats[(repeats - run_starts) % 2 == 0] + 1
        usable_counts = self._counts[pair_ids] - np.bincount(
            ranks[overlapping], minlength=len(pair_ids)
        )
        self._counts[pair_ids[usable_counts < MIN_COUNT]] = 0
        return np.delete(positions, overlapping), np.delete(ranks, overlapping)

    def _index(
        self, positions: np.ndarray, left_symbols: np.ndarray, right_symbols: np.ndarray
    ) -> None:
        """Index new pairs. Counts only decrease, so pairs that are already rare are skipped."""
        pair_keys = np.multiply(left_symbols, len(self.lengths), dtype=np.int64)
        pair_keys += right_symbols
        pair_keys, positions = sort_key_value_pairs(pair_keys, positions)
        frequent_idx = np.flatnonzero(
            pair_keys[MIN_COUNT - 1 :] == pair_keys[: 1 - MIN_COUNT]
        )
        run_starts = np.flatnonzero(run_start_mask(pair_keys.take(frequent_idx)))
        sizes = np.diff(run_starts, append=len(frequent_idx)) + MIN_COUNT - 1
        positions = positions.take(concat_ranges(frequent_idx[run_starts], sizes))

        new_ids = self._listed + np.arange(len(sizes), dtype=np.int32)
        offset = self._bounds[self._listed]
        self._listed += len(new_ids)
        self._pair_at[positions] = np.repeat(new_ids, sizes)
        self._places[offset : offset + len(positions)] = positions
        self._bounds[new_ids + 1], self._counts[new_ids] = (
            offset + np.cumsum(sizes),
            sizes,
        )
        self._halves[:, new_ids] = np.divmod(
            pair_keys[frequent_idx[run_starts]], len(self.lengths)
        )


def _is_near_max_count(counts: np.ndarray) -> np.ndarray:
    return counts >= max(counts.max() // 2 + 1, MIN_COUNT)


def _select_non_overlapping(ranks: np.ndarray, overlaps_next: np.ndarray) -> np.ndarray:
    """Return a mask of non-overlapping occurrences, selected greedily from the lowest rank."""
    is_selected = np.ones(len(ranks), bool)
    conflicts = np.flatnonzero(overlaps_next)
    prefer_second = ranks.take(conflicts) > ranks.take(conflicts + 1)
    high_priority = conflicts + prefer_second
    low_priority = conflicts + ~prefer_second
    while len(high_priority):
        is_outranked = np.zeros(len(ranks), bool)
        is_outranked[low_priority] = True
        is_selected[low_priority.compress(~is_outranked.take(high_priority))] = False
        pending = is_selected.take(high_priority) & is_selected.take(low_priority)
        high_priority = high_priority.compress(pending)
        low_priority = low_priority.compress(pending)
    return is_selected
