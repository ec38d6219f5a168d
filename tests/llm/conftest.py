"""Helpers for the text operators: small document tables built by the tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a table of documents from texts; ids count from 0.

    An extra column named like an operator's result checks that clashing
    names do no harm.
    """
    def build(texts, **more):
        rows = [(i, text, "clash") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(3)

    return build
