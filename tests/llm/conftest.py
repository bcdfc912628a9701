"""Helpers for the corpus operators: small tables built by each test."""

from __future__ import annotations

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Build a ``documents`` table from (doc_id, text, lang, source) rows."""

    def build(rows):
        return spark.createDataFrame([(i, t, lang, s, None if t is None else len(t)) for i, t, lang, s in rows], DOC_SCHEMA)

    return build
