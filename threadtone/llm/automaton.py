"""An Aho-Corasick automaton over word ids, stored in four flat arrays.

States are numbered in breadth-first order from the root (0), so their incoming edges are sorted and
any transition can be found by binary search. Each state takes 18 bytes.

The current state depends only on the last N words, where N is the longest pattern's length. The
text is therefore split into chunks that overlap by N words, and each step is vectorised across all
chunks.
"""

from typing import NamedTuple

import numpy as np

# Id for a word that appears in no pattern. It resets the automaton to the root state.
UNKNOWN = -1

_LANE_WORDS = 128


class Automaton(NamedTuple):
    """An Aho-Corasick automaton as parallel arrays indexed by state.

    Attributes:
        edges: Incoming edge, with the parent state in the high 32 bits and the word in the low 32.
        depths: Number of words on the path from the root.
        failures: Failure link to the state of the longest proper suffix.
        outputs: Output link to the longest suffix that is a complete pattern, or the root if none.
    """

    edges: np.ndarray
    depths: np.ndarray
    failures: np.ndarray
    outputs: np.ndarray

    @classmethod
    def build(
        cls, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Automaton":
        """Build an automaton from the slices of ``words`` given by ``starts`` and ``lengths``."""
        levels, level_offsets = [np.array([-1])], [0, 1]
        pattern_states = np.zeros(len(starts), np.int64)
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            edges = pattern_states[active] << 32 | words[starts[active] + depth]
            level, edge_indices = np.unique(edges, return_inverse=True)
            pattern_states[active] = level_offsets[-1] + edge_indices
            levels.append(level)
            level_offsets.append(level_offsets[-1] + len(level))

        depths = np.repeat(
            np.arange(len(levels), dtype=np.uint16), np.diff(level_offsets)
        )
        trie = cls(
            np.concatenate(levels), depths, *np.zeros((2, len(depths)), np.int32)
        )
        trie.outputs[pattern_states] = pattern_states
        for offset, level in zip(level_offsets[2:], levels[2:]):
            states = slice(offset, offset + len(level))
            suffixes = trie._step(trie.failures[level >> 32], level & 0xFFFFFFFF)
            trie.failures[states] = suffixes
            trie.outputs[states] = np.maximum(
                trie.outputs[states], trie.outputs[suffixes]
            )
        return trie

    def scan(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and length of every pattern match."""
        overlap = int(self.depths[-1])
        padded = np.pad(words, (overlap, _LANE_WORDS), constant_values=UNKNOWN)
        chunks = np.lib.stride_tricks.sliding_window_view(padded, overlap + _LANE_WORDS)
        state_history = [np.zeros(len(chunks := chunks[::_LANE_WORDS]), np.int32)]
        for column in chunks.T:
            state_history.append(self._step(state_history[-1], column))

        states = np.column_stack(state_history[-_LANE_WORDS:]).ravel()
        ends, matches = np.arange(1, len(states) + 1), []
        while len(ends):
            patterns = self.outputs[states]
            ends = ends[patterns > 0]
            patterns = patterns[patterns > 0]
            matches.append(
                np.stack([ends - self.depths[patterns], self.depths[patterns]])
            )
            states = self.failures[patterns]
        return tuple(np.concatenate(matches, axis=1))

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the next state for each word, following failure links when no edge matches."""
        next_states = np.zeros(len(states), np.int32)
        pending = np.flatnonzero(words != UNKNOWN)
        states = states[pending]
        while len(pending):
            edges = states.astype(np.int64) << 32 | words[pending]
            indices = _batch_binary_search(self.edges, edges)
            has_edge = self.edges.take(indices) == edges
            next_states[pending] = indices * has_edge
            retry_indices = np.flatnonzero(~has_edge & (states > 0))
            pending = pending[retry_indices]
            states = self.failures[states[retry_indices]]
        return next_states


def _batch_binary_search(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of the last value less than or equal to each key.

    All searches advance in lockstep so that their cache misses overlap.
    """
    indices = np.zeros(len(keys), np.intp)
    size = len(sorted_values)
    while half := size // 2:
        indices += half * (sorted_values[half:].take(indices) <= keys)
        size -= half
    return indices
