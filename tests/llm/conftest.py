import pytest

from tests.llm.texts import make_edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd"), make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("none"), [], items=[])


@pytest.fixture(params=["odd_corpus", "empty_corpus", "small_dir"])
def corpus(request):
    """Return an input directory, parametrized over the edge-case, empty and small corpora."""
    return request.getfixturevalue(request.param)
