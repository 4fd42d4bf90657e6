"""Fixtures for the tokenizer and the input tables used in end-to-end corpus query tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from adhorizon.llm.tokens import DEFAULT_VOCABULARY, Encoder


@pytest.fixture(scope="session")
def corpus_dir(request, sample_dir) -> str:
    return str(
        Path(sample_dir).with_name(
            request.config.getoption("--tables", None) or "sf0.001"
        )
    )


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    return Encoder()


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that encodes text directly with the tokenizer and appends the EOS token id."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
