"""Shared fixtures for the corpus operator tests."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tests.llm.support import read_column


@pytest.fixture
def documents(frame: Callable[[str, list], DataFrame]) -> Callable[[list], DataFrame]:
    """Return a factory that builds a three-partition DataFrame from texts, with IDs starting at 0."""
    return lambda texts: frame(
        "doc_id bigint, text string", list(enumerate(texts))
    ).repartition(3)


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    """Return the sample texts keyed by document ID."""
    return read_column(sample_dir, "documents", "text")
