"""Rows that the tests of this folder build themselves."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Made-up texts with odd cases: nothing, white space of many kinds, other scripts, a very long line."""
    return [
        None, "", "   ", "\n", "a", "Hello, WORLD's 42nd test!!", "tab\tand\x0bmore\x1cunits\x85here\xa0now", "ΑΣ ΟΔΟΣ", "İstanbul é é ß",
        "日本語 のテスト 🙂🏽 end", "<|endoftext|>start<|startoftext|> <|EndOfText|>", "½ ² 1234567890", "!!!! **** ----", "x" * 5_000,
        "the cat sat on the mat " * 400, "the cat sat on the mat " * 400, "Hello, WORLD's 42nd test!!",
    ]
