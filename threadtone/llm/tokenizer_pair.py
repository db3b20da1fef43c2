"""Encode the same bytes with a byte-level tokenizer (A) and a SentencePiece tokenizer (B).

B prepends a space to each text, so A's input gets the same prefix. Neither vocabulary has a token
that spans a word and the following space. Texts can therefore be split at those spaces and encoded
word by word with a per-worker cache, without changing the token ids.
"""

import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from threadtone.llm.buffers import blob_array, flat_bytes
from threadtone.llm.tokens import ID_LIST_TYPE, encode_whole
from threadtone.llm.word_cache import WordCache, concat_lists

_SPACE = 0x20

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A, 0xA0])


class TokenizerPair:
    """Reads both tokenizer files on the driver and broadcasts them, so executors need no copy."""

    def __init__(
        self, spark: SparkSession, byte_level_path: str, sentencepiece_path: str
    ) -> None:
        files = (
            Path(byte_level_path).read_text("utf-8"),
            Path(sentencepiece_path).read_bytes(),
        )
        for path, vocab in zip(
            (byte_level_path, sentencepiece_path), LoadedPair(*files).spellings
        ):
            suffixed = pc.binary_join_element_wise(vocab, b"x", b"")
            if len(_words(suffixed).flatten()) > len(vocab):
                raise ValueError(f"{path} has tokens that span words")
        self._shared = spark.sparkContext.broadcast({"files": files})

    def loaded(self) -> "LoadedPair":
        # Workers reuse broadcast values across tasks, so the word cache is reused too.
        state = self._shared.value
        if "loaded" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["loaded"] = LoadedPair(*state["files"])
        return state["loaded"]


class LoadedPair:
    """Both tokenizers loaded in one process. ``spellings`` maps each one's token ids to bytes."""

    def __init__(self, byte_level_json: str, model_proto: bytes) -> None:
        a = Tokenizer.from_str(byte_level_json)
        b = SentencePieceProcessor(model_proto=model_proto)
        a.encode_special_tokens = True
        self._cache = WordCache(partial(_encode_words, a, b))
        self.spellings = _vocab_bytes(a), _piece_bytes(b)

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return both token id lists per text, or empty lists unless both round-trip exactly."""
        prefixed = pc.binary_join_element_wise(" ", texts.cast(pa.string()), "").cast(
            pa.binary()
        )
        words = _words(prefixed)
        encoded = words.flatten().cast(pa.string()).dictionary_encode()
        ids_by_word = self._cache.lookup(encoded.dictionary).take(encoded.indices)
        id_lists = [concat_lists(ids, words.offsets) for ids in ids_by_word.flatten()]

        decoded = map(_ids_to_bytes, id_lists, self.spellings)
        is_lossless = pc.and_(*(pc.equal(text, prefixed) for text in decoded))
        return tuple(
            pc.if_else(is_lossless, ids, pa.scalar([], ID_LIST_TYPE))
            for ids in id_lists
        )


def _encode_words(
    a: Tokenizer, b: SentencePieceProcessor, words: pa.Array
) -> pa.StructArray:
    unprefixed = (
        pc.utf8_slice_codeunits(words, 1).to_numpy(zero_copy_only=False).tolist()
    )
    piece_ids = pa.array(b.encode(unprefixed, num_threads=1), ID_LIST_TYPE)
    return pa.StructArray.from_arrays([encode_whole(a, words), piece_ids], ["a", "b"])


def _words(texts: pa.Array) -> pa.ListArray:
    """Split non-empty texts before each interior space that is known not to follow whitespace."""
    data, offsets = flat_bytes(texts)
    is_word_start = data == _SPACE
    is_word_start[1:] &= data[:-1] > _SPACE
    multibyte_pos = np.flatnonzero(is_word_start[2:] & (data[1:-1] >= 0x80))
    is_word_start[multibyte_pos[_IS_UNICODE_SPACE_BYTE[data[multibyte_pos]]] + 2] = (
        False
    )
    is_word_start[offsets[1:] - 1] = False
    is_word_start[offsets[:-1]] = True
    bounds = np.append(np.flatnonzero(is_word_start), len(data))
    return pa.ListArray.from_arrays(
        np.searchsorted(bounds, offsets), blob_array(data, bounds)
    )


def _ids_to_bytes(ids: pa.ListArray, spellings: pa.Array) -> pa.Array:
    data, offsets = flat_bytes(spellings.take(ids.flatten()))
    return blob_array(data, offsets[ids.offsets.to_numpy()])


def _vocab_bytes(tokenizer: Tokenizer) -> pa.Array:
    # Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
    byte_decoder = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], 0x100))
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return pa.array(
        [token.translate(byte_decoder).encode("latin-1") for token in tokens]
    )


def _piece_bytes(tokenizer: SentencePieceProcessor) -> pa.Array:
    def decode_piece(token_id: int) -> bytes:
        piece = tokenizer.id_to_piece(token_id)
        if tokenizer.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace("\u2581", " ").encode()

    return pa.array(list(map(decode_piece, range(len(tokenizer)))))
