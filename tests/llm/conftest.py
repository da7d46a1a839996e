"""Tokenizer fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
