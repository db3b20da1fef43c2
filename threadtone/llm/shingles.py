"""Compute word shingles for a batch of texts.

ASCII letters are lowercased and texts are split on ASCII whitespace. A text with fewer words than
the shingle width produces one shingle containing all its words. A text with no words produces none.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from threadtone.llm.buffers import mix64, lengths_to_offsets, concat_ranges


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return 64-bit shingle hashes for each text. Hashes are stable across batches."""
    vocab, codes, starts, counts = _dictionary_encode_words(texts, width)
    words = ["", *vocab.to_numpy(zero_copy_only=False)]
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64).take(
        codes
    )
    hashes = word_hashes.copy()
    for offset in range(1, width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes[:-offset] += word_hashes[offset:]
    return np.split(mix64(hashes[starts]), np.cumsum(counts)[:-1])


def encode_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Encode each text's shingles as dense integer ids that are collision-free within the batch."""
    vocab, codes, starts, counts = _dictionary_encode_words(texts, width)
    shingle_ids = np.zeros(len(starts), np.int64)
    for offset in range(width):
        prefix_keys = shingle_ids * (len(vocab) + 1) + codes[starts + offset]
        shingle_ids = np.unique(prefix_keys, return_inverse=True)[1]
    return np.split(shingle_ids, np.cumsum(counts)[:-1])


def _dictionary_encode_words(
    texts: pa.Array, width: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, 1-based word codes, shingle offsets and shingle count per text.

    Each text's codes are zero-padded so that a short text still fills one shingle.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    non_empty = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    encoded = word_lists.flatten().dictionary_encode()
    offsets = lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()]
    codes = np.insert(
        encoded.indices.to_numpy()[non_empty] + 1, np.repeat(offsets[1:], width - 1), 0
    )

    lengths = np.diff(offsets)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return (
        encoded.dictionary,
        codes,
        concat_ranges(lengths_to_offsets(lengths + width - 1)[:-1], counts),
        counts,
    )
