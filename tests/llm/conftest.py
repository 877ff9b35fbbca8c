"""Builders of small document tables for the text operators."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Rows of (doc_id, text) as a table with the usual columns."""

    def build(rows):
        data = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(data, "doc_id bigint, text string, lang string, source string, n_chars bigint")

    return build
