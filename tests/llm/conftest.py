"""A way to run an operator over hand-made rows."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


@pytest.fixture(scope="session")
def documents(spark):
    """Documents from ``(doc_id, text[, lang[, source]])`` tuples."""

    def make(rows):
        full = [(*r, *[None] * (4 - len(r)), len(r[1]) if r[1] else None) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(3)

    return make
