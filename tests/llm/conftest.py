import pytest

from evenkeel.llm.jobs import load_vocabulary
from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS


@pytest.fixture
def documents(frame):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: frame(list(enumerate(texts)), "doc_id long, text string")


@pytest.fixture
def odd_documents(frame):
    return frame(EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()
