"""Small synthetic corpora for the LLM operator tests."""

from __future__ import annotations

import pytest

from tests.llm.support import EDGE_CASE_ROWS, EDGE_CASE_SCHEMA, create_df


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return documents with nulls, blank and long texts, duplicates and conflicting column names."""
    return create_df(spark, EDGE_CASE_ROWS, EDGE_CASE_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    """Return an empty documents DataFrame."""
    return create_df(spark, [], EDGE_CASE_SCHEMA)
