"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import pytest

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """A null and an empty text, a very long one, repeated texts, and a row without id."""
    texts = [None, "", "One line. Two.\nAnother line.", "One line. Two.\nAnother line.", "word " * 60_000, " \n\n ", "Été: 12 ½ 日本 𝔸"]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)] + [(None, "no id", None, None, None)]
    return spark.createDataFrame(rows, DOCS_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS_SCHEMA)
