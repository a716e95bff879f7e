"""Fixture for the sample corpus used by the LLM tests."""

import pytest

from tests.support import sample_dir


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return sample_dir("sf0.01")
