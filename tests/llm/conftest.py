"""Helpers for the corpus operators: small tables of made-up texts."""

from __future__ import annotations

import os

import pytest

WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu", "re") for b in ("na", "so", "vi", "du") for c in ("", "r", "st", "ng")]


@pytest.fixture
def documents(spark):
    """Builds a documents table; an extra column clashes with names that the operators use."""

    def build(texts, **columns):
        rows = [(k, t, "clash", *(c[k] for c in columns.values())) for k, t in enumerate(texts)]
        kinds = "".join(f", {name} {'int' if name == 'toxic' else 'string'}" for name in columns)
        return spark.createDataFrame(rows, "doc_id long, text string, keys string" + kinds)

    return build


@pytest.fixture
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabulary files")
    return os.environ["TOKENIZER_DIR"]
