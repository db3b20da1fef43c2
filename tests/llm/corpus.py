"""Builders for small document DataFrames used in tests. All texts are synthetic."""

import struct
from collections import defaultdict
from itertools import accumulate
from random import Random

from threadtone.runtime import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "word",
    "Ünï ÇODE ß İ 😀 中文 é   \x85 \x00 \x1c x",
    "\n\na\n\nb\r\n",
    "it's <|endoftext|> 1234 ... $5",
]


def documents(spark, rows, **extra_columns):
    """Build a DataFrame from (id, text) pairs, adding a constant string column per keyword."""
    pairs = rows.items() if isinstance(rows, dict) else rows
    schema = ", ".join(
        ["doc_id long, text string", *(f"`{name}` string" for name in extra_columns)]
    )
    return create_small_dataframe(
        spark,
        [{"doc_id": doc_id, "text": text} | extra_columns for doc_id, text in pairs],
        schema,
    )


def generate_text(seed, num_words):
    rng = Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_contiguous(chunks, capacity):
    """Assert that chunks are contiguous from offset 0 and within capacity; return sequence lengths."""
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    sequence_lengths = []
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        *expected_offsets, total_length = accumulate(lengths, initial=0)
        assert list(offsets) == expected_offsets and total_length <= capacity
        sequence_lengths.append(total_length)
    return sequence_lengths
