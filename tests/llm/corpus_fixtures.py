"""Fixtures of the corpus tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text), with a column whose name the operators use inside."""

    def make(rows):
        full = [(i, t, "en", f"src{n % 4}", len(t or ""), "x") for n, (i, t) in enumerate(rows)]
        return spark.createDataFrame(full, DOCS + ", length string")

    return make
