"""A size-bounded cache of per-word tokenizer output, backed by Arrow arrays."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadtone.llm.buffers import flat_bytes, mix64

CACHE_BYTES = 48 << 20

_TAG_BITS = 20


class WordCache:
    """Cache of encoded words in insertion order, so frequent words tend to come first."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]) -> None:
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._results, self._tags = encode(self._words), _tags(self._words)

    def lookup(self, unique_words: pa.Array) -> pa.Array:
        """Return the result for each word, encoding only the cache misses."""
        if self._words.nbytes + self._results.nbytes > CACHE_BYTES:
            num_retained = len(self._words) * 3 // 4
            self._words, self._results = (
                self._words[:num_retained],
                self._results[:num_retained],
            )
            self._tags = self._tags[:num_retained]
        tags = _tags(unique_words)
        tag_mask = np.zeros(1 << _TAG_BITS, bool)
        tag_mask[tags] = True
        candidate_indices = pa.array(np.flatnonzero(tag_mask.take(self._tags)))
        indices = candidate_indices.take(
            pc.index_in(unique_words, value_set=self._words.take(candidate_indices))
        )
        indices = indices.fill_null(-1).to_numpy().copy()

        misses = unique_words.filter(indices < 0)
        self._results = pa.concat_arrays([self._results, self._encode(misses)])
        self._tags = np.concatenate([self._tags, tags[indices < 0]])
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        return self._results.take(indices)


def concat_lists(
    lists: pa.ListArray, boundaries: pa.Array | np.ndarray
) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive boundaries."""
    return pa.ListArray.from_arrays(lists.offsets.take(boundaries), lists.flatten())


def _tags(words: pa.Array) -> np.ndarray:
    """Hash each word's first and last eight bytes into a short tag that avoids most comparisons."""
    data, offsets = flat_bytes(words)
    byte_windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    unused_bits = (8 * np.maximum(8 - np.diff(offsets), 0)).astype(np.uint64)
    prefixes = byte_windows[offsets[:-1]]
    suffixes = byte_windows[np.maximum(offsets[1:] - 8, offsets[:-1])]
    return (
        mix64(mix64(prefixes << unused_bits) ^ suffixes << unused_bits)
        >> (64 - _TAG_BITS)
    ).astype(np.intp)
