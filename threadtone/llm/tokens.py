"""Encode documents as token ids using a Hugging Face ``tokenizers`` file."""

import os
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from threadtone.llm.buffers import blob_array, flat_bytes, lengths_to_offsets
from threadtone.llm.word_cache import WordCache, concat_lists

# Target bytes of text per ``DocumentEncoder.encode`` call.
BATCH_BYTES = 3 << 20

ID_LIST_TYPE = pa.list_(pa.uint32())

_TEXTS_PER_CALL = 32
_PUNCTUATION = '.,;:!?#$%&*)"'
_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PROBE_TEXT = " It's  2 o'clock,\n\nSaid\tZoë. - (twice)! NO!?"


class DocumentEncoder:
    """Encodes whole texts without special tokens, and appends ``end_id`` to each.

    The tokenizer file is read on the driver and broadcast, so executors need no local copy.

    Set ``by_word`` if the tokenizer is case-insensitive, drops whitespace, and encodes each word
    independently of adjacent words and punctuation. Each worker then caches recent words and only
    tokenizes cache misses, which is many times faster and produces the same ids.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, by_word: bool = False
    ) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        probe = pa.array([_PROBE_TEXT])
        if by_word and _make_word_encoder(tokenizer)(probe) != encode_whole(
            tokenizer, probe
        ):
            raise ValueError(f"{path} does not encode a text word by word")
        self.end_id = end_id
        self.id_count = max(*tokenizer.get_vocab().values(), end_id) + 1
        self._by_word = by_word
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset, ending with the total count."""
        # Workers reuse broadcast values across tasks, so the word cache is reused too.
        state = self._shared.value
        if "encode" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(state["definition"])
            text_encoder = partial(encode_whole, tokenizer)
            state["encode"] = (
                _make_word_encoder(tokenizer) if self._by_word else text_encoder
            )
        id_lists = state["encode"](texts)
        offsets = id_lists.offsets.to_numpy().astype(np.int64)
        ids = np.insert(id_lists.flatten().to_numpy(), offsets[1:], self.end_id)
        return ids.astype("<u4", copy=False), offsets + np.arange(len(offsets))


def encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Return the token ids of each text, without special tokens."""
    strings = texts.to_numpy(zero_copy_only=False).tolist()
    ids = []
    for start in range(0, len(strings), _TEXTS_PER_CALL):
        batch = strings[start : start + _TEXTS_PER_CALL]
        ids += [
            enc.ids
            for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
    return pa.array(ids, ID_LIST_TYPE)


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    cache = WordCache(
        partial(_encode_parts, tokenizer, _build_normalization_map(tokenizer))
    )

    def encode(texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = words.flatten().dictionary_encode()
        parts = _split_trailing_punctuation(encoded.dictionary).dictionary_encode()
        ids_by_part = cache.lookup(parts.dictionary).take(parts.indices)
        ids_by_word = concat_lists(ids_by_part, np.arange(0, len(ids_by_part) + 1, 2))
        return concat_lists(ids_by_word.take(encoded.indices), words.offsets)

    return encode


def _build_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin letter to its form after normalization and pre-tokenization."""

    def normalize(letter: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(letter)
            if tokenizer.normalizer
            else letter
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        return (
            pre_tokenizer.pre_tokenize_str(normalized)[0][0]
            if pre_tokenizer
            else normalized
        )

    return {n: normalize(chr(n)) for n in range(256) if re.match(_LATIN_WORD, chr(n))}


def _encode_parts(
    tokenizer: Tokenizer, letters: dict[int, str], parts: pa.Array
) -> pa.ListArray:
    """Encode each part. Latin-only parts are single words and are passed directly to the model."""
    is_latin = pc.match_substring_regex(parts, _LATIN_WORD).to_numpy(
        zero_copy_only=False
    )
    words = parts.filter(is_latin).to_numpy(zero_copy_only=False)
    normalized = (word if word.isascii() else word.translate(letters) for word in words)
    lengths, flat_ids = [], []
    for tokens in map(tokenizer.model.tokenize, normalized):
        lengths.append(len(tokens))
        flat_ids += [token.id for token in tokens]
    latin_ids = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), np.array(flat_ids, np.uint32)
    )
    ids = pa.concat_arrays(
        [latin_ids, encode_whole(tokenizer, parts.filter(~is_latin))]
    )
    return ids.take(
        np.where(is_latin, np.cumsum(is_latin), len(latin_ids) + np.cumsum(~is_latin))
        - 1
    )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word in two, so that ``Word``, ``word,`` and ``word.`` share one cache entry.

    A word of Latin letters is split into its lowercased stem and trailing punctuation. Any other
    word is left unchanged and paired with an empty suffix.
    """
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    is_latin = pc.match_substring_regex(stems, _LATIN_WORD)
    data, offsets = flat_bytes(pc.if_else(is_latin, pc.ascii_lower(words), words))
    bounds = np.repeat(offsets, 2)[:-1]
    bounds[1::2] += pc.if_else(
        is_latin, pc.binary_length(stems), pc.binary_length(words)
    ).to_numpy()
    return blob_array(data, bounds).cast(pa.string())
