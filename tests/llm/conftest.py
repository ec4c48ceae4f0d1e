"""Fixtures for the corpus tests."""

import pytest

from demandcast.llm.documents import read_table


@pytest.fixture(scope="session")
def sample_documents(spark, sample):
    return read_table(spark, sample, "documents")
