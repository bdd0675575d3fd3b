"""Tokenizer fixtures for the corpus tests: the library's codec and the `tokenizers` reference implementation."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from riskloom.llm.bpe import DEFAULT_TOKENIZER, BytePairCodec


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return BytePairCodec()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="session", params=[DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def codec_and_tokenizer(request) -> tuple[BytePairCodec, Tokenizer]:
    path = str(Path(os.environ["TOKENIZER_DIR"], request.param))
    return BytePairCodec(path), Tokenizer.from_file(path)
