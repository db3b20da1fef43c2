"""Compress token id sequences into bit-packed Re-Pair grammars with random-access decoding."""

from typing import NamedTuple

import numpy as np

from threadtone.llm.buffers import lengths_to_offsets
from threadtone.llm.re_pair import replace_pairs

SEEK_STEP = 1024

# Packed array header: seven bytes for the length, then one byte for the bit width.
_HEADER_BYTES = 8


class Grammar(NamedTuple):
    """A bit-packed Re-Pair grammar.

    Symbols below ``terminals`` are token ids; symbol ``terminals + n`` refers to rule ``n``.

    The other fields are packed arrays. ``rules`` holds two symbols per rule, ``lengths`` the number
    of tokens each rule expands to, and ``seek`` the token offset of every ``SEEK_STEP``-th entry in
    ``symbols``.
    """

    terminals: int
    rules: bytes
    lengths: bytes
    symbols: bytes
    seek: bytes


def compress(token_ids: np.ndarray, num_terminals: int) -> Grammar:
    """Add rules until no pair replacement saves space, then pack at the minimum bit width."""
    symbols, rules, lengths = replace_pairs(token_ids, num_terminals)
    seek_table = lengths_to_offsets(lengths.take(symbols))[:-1:SEEK_STEP]
    return Grammar(
        num_terminals,
        *map(pack, (rules.ravel(), lengths[num_terminals:], symbols, seek_table))
    )


def extract(grammar: Grammar, start: int, stop: int) -> np.ndarray:
    """Decode the token ids in ``[start, stop)``, unpacking only the symbol blocks that cover them."""
    seek_table = unpack(grammar.seek)
    rules = unpack(grammar.rules).reshape(-1, 2).T.copy()
    lengths = np.concatenate(
        [np.ones(grammar.terminals, np.int64), unpack(grammar.lengths)]
    )
    start_block = np.searchsorted(seek_table, start, "right") - 1
    stop_block = np.searchsorted(seek_table, stop)
    symbols = unpack(grammar.symbols, start_block * SEEK_STEP, stop_block * SEEK_STEP)

    offsets = lengths_to_offsets(lengths.take(symbols))
    token_ids = np.empty(offsets[-1], "<u4")
    offsets = offsets[:-1]
    while len(symbols):
        token_ids[offsets] = symbols
        pending = np.flatnonzero(symbols >= grammar.terminals)
        children = rules.take(symbols.take(pending) - grammar.terminals, axis=1)
        offsets = offsets.take(pending)
        symbols = children.ravel()
        offsets = np.concatenate([offsets, offsets + lengths.take(children[0])])
    return token_ids[start - seek_table[start_block] : stop - seek_table[start_block]]


def pack(values: np.ndarray) -> bytes:
    """Bit-pack integers of up to 56 bits at the largest value's width, least significant bit first."""
    bit_width = max(int(values.max(initial=0)).bit_length(), 1)
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    bits = np.unpackbits(value_bytes, axis=1, count=bit_width, bitorder="little")
    header = len(values).to_bytes(_HEADER_BYTES - 1, "little") + bytes([bit_width])
    return header + np.packbits(bits, bitorder="little").tobytes()


def unpack(packed: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    size = int.from_bytes(packed[: _HEADER_BYTES - 1], "little")
    bit_width = packed[_HEADER_BYTES - 1]
    bit_offsets = 8 * _HEADER_BYTES + bit_width * np.arange(
        *slice(start, stop).indices(size)
    )
    words = np.ndarray(len(packed), "<i8", packed + bytes(7), strides=1)
    return (words[bit_offsets >> 3] >> (bit_offsets & 7)) & ((1 << bit_width) - 1)
