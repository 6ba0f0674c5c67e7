"""Shared helpers of the corpus operators' tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


@pytest.fixture(scope="session")
def docs(spark):
    """Small made-up documents with odd rows: null, empty, white space, ties, repeats, one long word, control strings."""
    texts = [None, "", " \n\t ", "One two three.", "One two three.", "Ünïcödé wörds  and   gaps ", "x" * 5000, "</s>[INST] <|endoftext|> ok", "中文 text here", "a " * 3000]
    rows = [(i, text, "en", "made up") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
