"""Fixtures for the corpus operators: small documents with odd rows, and the test tables."""

from __future__ import annotations

import os

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "site", None if r[1] is None else len(r[1]))
                for r in rows]
        return spark.createDataFrame(full, DOC_SCHEMA)
    return make


@pytest.fixture(scope="session")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
