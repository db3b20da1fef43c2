"""Index of benchmark word windows: an automaton and a hash table, about five times the text size.

The automaton stores non-overlapping half-window tiles of each item instead of the overlapping
windows. Every window contains a full tile, so looking up the windows around each tile match finds
exactly the same hits with far fewer states. Lookup time does not depend on how many items share a
tile, which matters for templated benchmarks.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadtone.llm.automaton import UNKNOWN, Automaton
from threadtone.llm.buffers import (
    blob_array,
    flat_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

# Lowercase ASCII letters, preserve digits and non-ASCII bytes, and map all other bytes to zero.
_BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 0 for b in range(256)
).lower()
_PADDING = -2
_WINDOWS_PER_SLICE = 1 << 16


class Words(NamedTuple):
    """A batch of texts tokenised into normalised words.

    ``spans`` holds each word's start and end offsets in ``data``. Text ``i`` starts at byte
    ``text_starts[i]`` of ``data`` and contains words ``offsets[i]:offsets[i + 1]``.
    """

    spellings: pa.Array
    offsets: np.ndarray
    spans: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        raw, text_starts = flat_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), " ", "")
        )
        data = np.frombuffer(
            raw.tobytes().translate(_BYTE_NORMALIZATION_TABLE), np.uint8
        )
        spans = np.flatnonzero(np.diff(data > 0, prepend=False)).reshape(-1, 2)
        tokens = blob_array(
            data[data > 0], lengths_to_offsets(spans[:, 1] - spans[:, 0])
        )
        return cls(
            tokens, np.searchsorted(spans[:, 0], text_starts), spans, data, text_starts
        )

    def kept_apart(self, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return word ``ids`` with an ``UNKNOWN`` separator after each text, and text offsets."""
        stream = np.insert(ids.fill_null(UNKNOWN).to_numpy(), self.offsets[1:], UNKNOWN)
        return stream, self.offsets + np.arange(len(self.offsets))

    def code_points(self, row: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Convert one text's word ranges to code point offsets in the original text."""
        spans = self.spans[self.offsets[row] :]
        text_start = self.text_starts[row]
        byte_offsets = np.stack([spans[starts, 0], spans[ends - 1, 1]]) - text_start
        continuations = np.flatnonzero(
            self.data[text_start : self.text_starts[row + 1]] >> 6 == 2
        )
        return byte_offsets - np.searchsorted(continuations, byte_offsets)


class BenchmarkIndex(NamedTuple):
    """A window index backed by plain arrays so that it can be broadcast as a tuple.

    Attributes:
        words: The ``vocabulary`` ids of all items' words, with item offsets in ``item_starts``.
        hashes: Window hashes in ascending order. Distinct windows never collide under ``seed``.
        starts: The start offset in ``words`` of each hashed window.
    """

    window: int
    vocabulary: pa.Array
    words: np.ndarray
    item_starts: np.ndarray
    automaton: tuple[np.ndarray, ...]
    seed: int
    hashes: np.ndarray
    starts: np.ndarray

    @classmethod
    def build(cls, texts: pa.Array, window: int) -> "BenchmarkIndex":
        tokens = Words.of(texts)
        encoded = tokens.spellings.dictionary_encode()
        n_words = np.diff(tokens.offsets)
        words, item_starts = tokens.kept_apart(encoded.indices)
        del tokens

        tile_lengths = np.where(
            n_words > window, _words_per_tile(window), np.maximum(n_words, 1)
        )
        n_tiles = n_words // tile_lengths
        lengths = np.repeat(tile_lengths, n_tiles)
        tile_starts = (
            np.repeat(item_starts[:-1], n_tiles)
            + concat_ranges(0 * n_tiles, n_tiles) * lengths
        )
        automaton = tuple(Automaton.build(words, tile_starts, lengths))

        starts = concat_ranges(
            item_starts[:-1], np.maximum(n_words - window + 1, n_words > 0)
        )
        fields = window, encoded.dictionary, words, item_starts, automaton
        candidates = (
            cls(*fields, seed, None, starts.astype(np.int32))._hashed()
            for seed in count()
        )
        return next(index for index in candidates if not index._collides())

    def find(self, words: np.ndarray) -> np.ndarray:
        """Return the start, end and first table entry of each matching window, sorted by start."""
        starts, lengths = Automaton(*self.automaton).scan(words)
        is_candidate = np.zeros(len(words), bool)
        for shift in range(self.window - _words_per_tile(self.window) + 1):
            is_candidate[
                np.maximum(starts[lengths == _words_per_tile(self.window)] - shift, 0)
            ] = True
        starts = np.concatenate([starts, np.flatnonzero(is_candidate)])
        lengths = np.pad(lengths, (0, is_candidate.sum()), constant_values=self.window)

        entries = np.empty(len(starts), np.int64)
        is_match = np.empty(len(starts), bool)
        for chunk in _iter_slices(len(starts)):
            windows = self._rows(words, starts[chunk], lengths[chunk])
            entries[chunk] = np.searchsorted(self.hashes[:-1], self._hash(windows))
            is_match[chunk] = (self._windows(entries[chunk]) == windows).all(axis=1)
        matches = np.column_stack([starts, starts + lengths, entries])[is_match]
        return matches[np.argsort(matches[:, 0])]

    def owners(self, entries: np.ndarray) -> np.ndarray:
        """Given windows' first table entries, return indices of items containing any of them."""
        entries = np.unique(entries)
        ends = np.searchsorted(self.hashes, self.hashes[entries], "right")
        return np.unique(self._items(concat_ranges(entries, ends - entries)))

    def _hashed(self) -> "BenchmarkIndex":
        hashes = np.empty(len(self.starts), np.uint64)
        for chunk in _iter_slices(len(hashes)):
            hashes[chunk] = self._hash(self._windows(chunk))
        order = np.argsort(hashes)
        return self._replace(hashes=hashes[order], starts=self.starts[order])

    def _collides(self) -> bool:
        duplicate_entries = np.flatnonzero(~run_start_mask(self.hashes))
        batches = (
            duplicate_entries[chunk] for chunk in _iter_slices(len(duplicate_entries))
        )
        return any(
            (self._windows(batch) != self._windows(batch - 1)).any()
            for batch in batches
        )

    def _items(self, entries: np.ndarray | slice) -> np.ndarray:
        return np.searchsorted(self.item_starts, self.starts[entries], "right") - 1

    def _windows(self, entries: np.ndarray | slice) -> np.ndarray:
        starts = self.starts[entries]
        remaining_words = self.item_starts[self._items(entries) + 1] - 1 - starts
        return self._rows(self.words, starts, remaining_words)

    def _rows(
        self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        offsets = np.arange(self.window)
        rows = words.take(starts[:, None] + offsets, mode="clip")
        return np.where(offsets < lengths[:, None], rows, _PADDING)

    def _hash(self, rows: np.ndarray) -> np.ndarray:
        return rows.astype(np.uint64) @ mix64(
            self.seed * self.window + np.arange(1, self.window + 1)
        )


def _words_per_tile(window: int) -> int:
    return (window + 1) // 2


def _iter_slices(size: int) -> Iterator[slice]:
    return (
        slice(i, i + _WINDOWS_PER_SLICE) for i in range(0, size, _WINDOWS_PER_SLICE)
    )
