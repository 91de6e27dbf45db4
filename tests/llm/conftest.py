import pytest

from tests.llm.corpus import write_corpus


@pytest.fixture
def corpus(tmp_path_factory):
    """Return a factory that writes a corpus folder from the given rows, leaving all other tables empty."""
    return lambda **tables: write_corpus(tmp_path_factory.mktemp("corpus"), **tables)
