import pytest

from tests.llm.support import Corpus


@pytest.fixture(scope="session")
def corpus(given):
    """The shared test corpus, with 1,000 documents and 250 pages."""
    return Corpus(given.folder)
