"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from foldcast.llm.support.tokens import DocumentEncoder
from tests.llm.corpus import documents, make_edge_case_documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents, with extra columns that conflict with the operators' column names."""
    return documents(spark, make_edge_case_documents())


@pytest.fixture(scope="session")
def no_docs(spark):
    """An empty DataFrame with the same schema as ``odd_docs``."""
    return documents(spark, [])


@pytest.fixture(scope="session")
def encoder(spark):
    """The default tokenizer, with 1 as the end-of-document token ID."""
    return DocumentEncoder.load(spark, end_id=1)
