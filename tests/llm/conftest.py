import os

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from threadtone.llm.queries import (
    ALIGNED_FILES,
    END_ID,
    TOKENIZER_FILE,
    load_word_encoder,
)


@pytest.fixture(scope="session")
def sample_texts(sample_folder):
    """Return the 1,000 sample documents as a dict from id to text."""
    table = pq.read_table(f"{sample_folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def encoder(spark):
    return load_word_encoder(spark)


@pytest.fixture(scope="session")
def ids_of():
    """Return a function that encodes a full text in one tokenizer call and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture(scope="session")
def plain_tokenizers():
    """Load the unwrapped byte-level and SentencePiece tokenizers used for alignment."""
    byte_path, sp_path = (
        os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_FILES
    )
    byte_tokenizer = Tokenizer.from_file(byte_path)
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=sp_path)
