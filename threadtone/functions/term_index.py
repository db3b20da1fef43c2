"""Hash lookups of a text's terms in a broadcast term list, inside the task that holds the text.

Spark SQL searches a map value linearly, and exploding terms into a join costs a shuffle to bring
each text's terms together again. These Arrow functions keep featurizing and scoring map-only.
"""

import sys
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from threadtone.functions.text import GRAM_VIEWS, MARK_PATTERN, TextOptions

# The helpers below travel with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The most terms that are ever broadcast: some tens of megabytes with their weights.
MAX_INDEXED_TERMS = 1 << 20

# Texts are looked up in lots of this size. Their n-grams take some fifty times the memory.
_LOT_BYTES = 1 << 18

# Enough bits that the entries of a lot take only a few hundredths of all fingerprints.
_FINGERPRINT_BITS = 22

_UNICODE_SPACE = r"[\t-\r\x85\p{Z}]"


class TermIndex:
    """A list of distinct terms, and any named weights for them, that every executor holds."""

    def __init__(
        self,
        spark: SparkSession,
        terms: pa.ChunkedArray,
        options: TextOptions,
        weights: Mapping[str, np.ndarray] | None = None,
    ) -> None:
        if len(terms) > MAX_INDEXED_TERMS:
            raise ValueError(
                f"{len(terms)} terms exceed the limit of {MAX_INDEXED_TERMS}"
            )
        self.terms = terms.combine_chunks().cast(pa.string())
        self.options = options
        self._spark = spark
        self._weights = dict(weights or {})
        prints = _fingerprints(self.terms)
        lookup = _Lookup(
            self.terms, prints, self._weights, options.views, options.raw_whitespace
        )
        self._shared = spark.sparkContext.broadcast(tuple(lookup))

    def merged(self, other: "TermIndex", prefix: str) -> "TermIndex | None":
        """One index that also sums the ``other``'s weights, under names with ``prefix``.

        None if the two read texts differently, or have too many terms between them.
        """
        terms = pc.unique(pa.concat_arrays([self.terms, other.terms]))
        if self.options != other.options or len(terms) > MAX_INDEXED_TERMS:
            return None
        weights = {}
        for index, start in ((self, ""), (other, prefix)):
            positions = (
                pc.index_in(terms, value_set=index.terms).fill_null(-1).to_numpy()
            )
            for name, own in index._weights.items():
                weights[start + name] = np.append(own, 0.0)[positions]
        return TermIndex(self._spark, pa.chunked_array([terms]), self.options, weights)

    def as_table(self) -> DataFrame:
        """Each ``term`` with its ``position`` in the vectors of ``counts``, and its weights."""
        columns = {
            "position": np.arange(len(self.terms), dtype=np.int32),
            "term": self.terms,
        }
        return self._spark.createDataFrame(pa.table(columns | self._weights))

    def counts(self, clean_text: str) -> Column:
        """A sparse MLlib vector of how often each term is in the text's bag."""
        # MLlib rejects vectors without dimensions.
        size = max(len(self.terms), 1)

        def count_terms(lookup: _Lookup, texts: pa.Array) -> pa.Array:
            rows, positions = lookup.known_entries(texts)
            cells, counts = np.unique(rows * size + positions, return_counts=True)
            offsets = np.searchsorted(cells, np.arange(len(texts) + 1) * size).astype(
                np.int32
            )
            fields = {
                "type": np.zeros(len(texts), np.int8),
                "size": np.full(len(texts), size, np.int32),
                "indices": pa.ListArray.from_arrays(
                    offsets, (cells % size).astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(offsets, counts.astype(np.float64)),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return self._apply(count_terms, clean_text, VectorUDT())

    def sums(self, clean_text: str) -> Column:
        """A struct with, for each of the named weights, its sum over the text's bag."""

        def sum_weights(lookup: _Lookup, texts: pa.Array) -> pa.Array:
            rows, positions = lookup.known_entries(texts)
            totals = [
                np.bincount(rows, weights[positions], len(texts)).astype(np.float64)
                for weights in lookup.weights.values()
            ]
            return pa.StructArray.from_arrays(totals, list(lookup.weights))

        result = ", ".join(f"{name} double" for name in self._weights)
        return self._apply(sum_weights, clean_text, result)

    def sizes(self, clean_text: str) -> Column:
        """A struct with the number of ``entries`` in the text's bag, and how many are ``known``."""

        def measure_bag(lookup: _Lookup, texts: pa.Array) -> pa.Array:
            rows, positions = lookup.entries(texts)
            sizes = [
                np.bincount(r, minlength=len(texts))
                for r in (rows, rows[positions >= 0])
            ]
            return pa.StructArray.from_arrays(sizes, ["entries", "known"])

        return self._apply(measure_bag, clean_text, "entries bigint, known bigint")

    def _apply(self, function: Callable, column: str, result: DataType | str) -> Column:
        shared = self._shared

        def per_task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lookup = _Lookup(*shared.value)
            for texts in _rebatch_by_bytes(batches):
                yield function(lookup, texts)
            # The worker outlives the task, and Arrow's allocator would keep all that it freed.
            pa.default_memory_pool().release_unused()

        per_task.__name__ = function.__name__
        return F.arrow_udf(per_task, result)(column)


class _Lookup(NamedTuple):
    """An index as a task sees it. It is broadcast as a plain tuple, which needs no import."""

    terms: pa.Array
    fingerprints: np.ndarray
    weights: dict[str, np.ndarray]
    views: tuple[str, ...]
    raw_whitespace: bool

    def entries(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For every bag entry: the row of its text, and its position among the terms or -1."""
        by_view = _entries_by_view(texts)
        rows = np.concatenate([by_view[view][0] for view in self.views])
        entries = pa.concat_arrays([by_view[view][1] for view in self.views])
        if self.raw_whitespace:
            pieces = pc.split_pattern_regex(entries, _UNICODE_SPACE)
            origins, entries = _flatten(pieces)
            rows = rows[origins]
        candidates = self.candidates(entries)
        found = pc.index_in(entries, value_set=self.terms.take(candidates)).fill_null(
            -1
        )
        return rows, np.append(candidates, -1)[found.to_numpy()]

    def candidates(self, entries: pa.Array) -> np.ndarray:
        """The positions of all terms that are among the entries, and of a few others.

        Arrow builds a hash table anew for each lot. One of these terms alone takes time and memory
        by the size of the lot, not by that of the vocabulary.
        """
        seen = np.zeros(1 << _FINGERPRINT_BITS, bool)
        seen[_fingerprints(entries)] = True
        return np.flatnonzero(seen[self.fingerprints])

    def known_entries(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``entries``, without the unknown ones."""
        rows, positions = self.entries(texts)
        known = np.flatnonzero(positions >= 0)
        return rows[known], positions[known]


def _rebatch_by_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same texts, whole and in order. A lot ends with the text that fills ``_LOT_BYTES``."""
    waiting, room = [], _LOT_BYTES
    for batch in batches:
        # A text's offset counts too, so that null and empty texts also fill a lot.
        ends = np.cumsum(
            pc.binary_length(batch).fill_null(0).to_numpy() + 8, dtype=np.int64
        )
        first = 0
        while (last := np.searchsorted(ends, room)) < len(batch):
            yield pa.concat_arrays([*waiting, batch[first : last + 1]])
            waiting = []
            first = last + 1
            room = ends[last] + _LOT_BYTES
        if first < len(batch):
            waiting.append(batch[first:])
        room -= ends.max(initial=0)
    if waiting:
        yield pa.concat_arrays(waiting)


def _entries_by_view(texts: pa.Array) -> dict[str, tuple[np.ndarray, pa.Array]]:
    """The entries of each view for a batch of clean texts, with the row each comes from."""
    rows, tokens = _flatten(pc.split_pattern(texts.cast(pa.large_string()), " "))
    spellings = tokens.dictionary_encode()
    marked = pc.match_substring_regex(spellings.dictionary, MARK_PATTERN).take(
        spellings.indices
    )
    is_word = ~marked.to_numpy(zero_copy_only=False)

    entries = {"parsed": (rows, tokens)}
    grams, whole = tokens, is_word
    for offset, view in enumerate(GRAM_VIEWS):
        if offset:
            joint = pa.scalar("_", tokens.type)
            grams = pc.binary_join_element_wise(grams[:-1], tokens[offset:], joint)
            whole = whole[:-1] & is_word[offset:] & (rows[:-offset] == rows[offset:])
        entries[view] = (rows[offset:][whole], grams.filter(whole))
    return entries


def _fingerprints(strings: pa.Array) -> np.ndarray:
    """A short hash of each string's length and of its first and last eight bytes."""
    if not len(strings):
        return np.empty(0, np.int32)
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    padded = np.pad(np.frombuffer(data, np.uint8), 8)
    # For every offset, the eight bytes before it as one number.
    before = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    lengths = np.diff(offsets).astype(np.uint64)
    foreign_bits = 64 - 8 * np.minimum(lengths, 8)
    heads = before[offsets[:-1] + 8] << foreign_bits
    tails = before[offsets[1:]] >> foreign_bits
    mixed = (heads * 0x9E3779B97F4A7C15 + tails + lengths) * 0xBF58476D1CE4E5B9
    return (mixed >> (64 - _FINGERPRINT_BITS)).astype(np.int32)


def _flatten(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """The non-empty strings in ``lists``, each with the index of its list."""
    filled = pc.not_equal(lists.flatten(), "")
    return pc.list_parent_indices(lists).filter(
        filled
    ).to_numpy(), lists.flatten().filter(filled)
