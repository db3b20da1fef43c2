"""Per-class interpolated Kneser-Ney language models that share their lowest orders.

A word is a run of letters and digits, mapped to a 128-symbol alphabet and terminated by symbol 0.
Word trigrams back off to bigrams, then to unigrams, and then to a character-level model. That model
conditions each symbol on up to eight preceding symbols in the word, and backs off to a trigram
model built from the continuation counts of all classes combined. A rare expression is therefore
about equally likely in every class.

Each class discounts its own counts by ``CLASS_DISCOUNT``. An n-gram at or below that count is
discounted to zero, and a context with only such n-grams gives all its probability mass to the lower
order. Neither needs to be stored, so the models stay small although every n-gram is counted and
scored.

N-grams and contexts are identified by 64-bit keys. Word-level keys are the XOR of one hash per word
and distance. A character n-gram is a 63-bit integer with the earliest symbol as its most
significant digit, and its context key is ``~(ngram // SYMBOLS)``.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from threadtone.llm.buffers import (
    blob_array,
    flat_bytes,
    mix64,
    lengths_to_offsets,
    run_start_mask,
)

ORDER = 9
SYMBOLS = 128
TRIGRAMS = SYMBOLS**3

# The shared model's discount, and a larger per-class one that keeps small classes from overfitting.
DISCOUNT = 0.75
CLASS_DISCOUNT = 3

# Symbol 1 is any digit, and the next 26 are the letters a to z. All other letters share the
# remaining symbols.
_DIGIT, _FIRST_LETTER, _FIRST_OTHER = 1, 2, 28


class Counts(NamedTuple):
    """Per-class discounted (``kept``) and raw (``total``) counts of stored n-grams and contexts."""

    keys: pd.Index
    kept: np.ndarray
    total: np.ndarray

    def smooth(
        self, ngrams: np.ndarray, contexts: np.ndarray, log_probs: np.ndarray
    ) -> None:
        """Interpolate ``ngrams`` with each class's lower-order ``log_probs``, updating them in place."""
        context_idx = self.keys.get_indexer(contexts)
        known = np.flatnonzero(context_idx >= 0)
        context_idx = context_idx[known]
        ngram_idx = self.keys.get_indexer(ngrams[known])
        stored = np.flatnonzero(ngram_idx >= 0)
        for class_log_probs, discounted, total in zip(log_probs, self.kept, self.total):
            context_totals = np.maximum(total[context_idx], 1)
            class_log_probs[known] += np.log1p(
                -discounted[context_idx] / context_totals
            )
            nonzero = stored[discounted[ngram_idx[stored]] > 0]
            ngram_log_probs = np.log(
                discounted[ngram_idx[nonzero]] / context_totals[nonzero]
            )
            class_log_probs[known[nonzero]] = np.logaddexp(
                class_log_probs[known[nonzero]], ngram_log_probs
            )


class Grams:
    """The n-grams of a batch of texts.

    Attributes:
        words: The vocabulary, aligned with ``hashes``.
        codes: The vocabulary index of each token. ``rows`` holds the index of its source text.
        keys: For each token, the keys of its word and of the two preceding words.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.words, self.codes, self.rows = encode_words(texts)
        word_bytes = self.words.to_numpy(zero_copy_only=False)
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), "u8").view(
            np.int64
        )
        self.keys, is_text_start = [self.hashes[self.codes]], run_start_mask(self.rows)
        for distance in (1, 2):
            prev_keys = np.where(is_text_start, 0, np.roll(self.keys[-1], 1))
            self.keys.append(mix64(prev_keys + distance).view(np.int64))

    def needed_keys(self) -> np.ndarray:
        """Return every key that ``log_probabilities`` may look up."""
        char_ngrams = word_grams(self.words)[0]
        word_keys = (keys for order in self._orders() for keys in order)
        return pd.unique(
            np.concatenate([char_ngrams, ~(char_ngrams // SYMBOLS), *word_keys])
        )

    def log_probabilities(self, counts: Counts, backoff: np.ndarray) -> np.ndarray:
        """Return the log-probability of each token under each class."""
        char_ngrams, word_ids = word_grams(self.words)
        log_probs = np.tile(
            np.log(backoff[char_ngrams % TRIGRAMS]), (len(counts.kept), 1)
        )
        counts.smooth(char_ngrams, ~(char_ngrams // SYMBOLS), log_probs)
        log_probs = np.array(
            [np.bincount(word_ids, class_log_probs) for class_log_probs in log_probs],
            np.float64,
        )
        unigrams, *higher_orders = self._orders()
        counts.smooth(*unigrams, log_probs)
        log_probs = log_probs.take(self.codes, axis=1)
        for ngrams, contexts in higher_orders:
            counts.smooth(ngrams, contexts, log_probs)
        return log_probs

    def _orders(self) -> list[tuple[np.ndarray, np.ndarray]]:
        word, prev1, prev2 = self.keys
        return [
            (self.hashes, 0 * self.hashes),
            *((word ^ context, context) for context in (prev1, prev1 ^ prev2)),
        ]


def encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary as symbol blobs, and each token's vocabulary index and source row."""
    terminated = pc.binary_join_element_wise(
        pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    code_points = np.frombuffer(
        str(flat_bytes(terminated)[0], "utf-8").encode("utf-32-le"), "<i4"
    )
    symbols = _symbol_table(int(code_points.max()) + 1).take(code_points)
    positions = np.flatnonzero(symbols | np.roll(symbols, 1))
    symbols = symbols[positions]
    word_ends = np.flatnonzero(symbols == 0)
    rows = (
        np.searchsorted(
            lengths_to_offsets(pc.utf8_length(terminated).to_numpy()),
            positions[word_ends],
            "right",
        )
        - 1
    )
    words = blob_array(symbols, np.append(0, word_ends + 1)).dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), rows


def word_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-gram ending at each symbol of each word, and that word's index."""
    symbols, offsets = flat_bytes(words)
    ngrams = symbols.astype(np.int64)
    multipliers = np.where(symbols[:-1] > 0, SYMBOLS, 0)
    for _ in range(ORDER - 1):
        ngrams[1:] = ngrams[:-1] * multipliers + symbols[1:]
    return ngrams, np.repeat(np.arange(len(words)), np.diff(offsets))


def shared_backoff(continuation_counts: np.ndarray) -> np.ndarray:
    """Estimate the probability of each low-order n-gram's last symbol from continuation counts."""
    if len(continuation_counts) == 1:
        return np.full(SYMBOLS, 1 / SYMBOLS)
    lower_order = shared_backoff(
        np.count_nonzero(continuation_counts.reshape(SYMBOLS, -1), axis=0)
    )
    counts = continuation_counts.reshape(-1, SYMBOLS)
    context_totals = counts.sum(axis=1, keepdims=True)
    num_successors = np.count_nonzero(counts, axis=1, keepdims=True)
    return interpolate(
        counts, context_totals, num_successors, np.resize(lower_order, counts.shape)
    ).ravel()


def interpolate(
    counts: np.ndarray,
    context_totals: np.ndarray,
    num_successors: np.ndarray,
    backoff: np.ndarray,
) -> np.ndarray:
    """Return the smoothed probability of each n-gram's last symbol, given its context.

    Each context occurred ``context_totals`` times, followed by ``num_successors`` distinct symbols.
    Unseen contexts fall back entirely to ``backoff``.
    """
    smoothed = np.maximum(counts - DISCOUNT, 0) + DISCOUNT * num_successors * backoff
    return np.where(
        context_totals > 0, smoothed / np.maximum(context_totals, 1), backoff
    )


def _symbol_table(size: int) -> np.ndarray:
    code_points = np.arange(max(size, 128), dtype="<u4")
    table = (_FIRST_OTHER + code_points % (SYMBOLS - _FIRST_OTHER)).astype(np.uint8)
    table[~np.char.isalnum(code_points.view("<U1"))] = 0
    table[ord("0") : ord("9") + 1] = _DIGIT
    table[ord("a") : ord("z") + 1] = np.arange(_FIRST_LETTER, _FIRST_OTHER)
    return table
