import pytest

from tests.support import samples
from tests.support.datasets import Dataset, get_shared_data_dir
from tests.support.sessions import build_test_session


@pytest.fixture(scope="session")
def spark():
    return build_test_session()


@pytest.fixture(scope="session")
def given():
    """The shared test dataset, with about 6,000 stored and 2,000 raw reports."""
    return Dataset(get_shared_data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """A small synthetic dataset consisting mostly of edge cases."""
    return Dataset.write(
        tmp_path_factory.mktemp("odd"), **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """A dataset that is empty except for the watchlist and search targets."""
    return Dataset.write(
        tmp_path_factory.mktemp("empty"),
        watchlist=samples.WATCHLIST,
        search_targets=samples.TARGETS,
    )


@pytest.fixture(scope="session", params=["given", "odd", "empty"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_data(tmp_path_factory):
    """A factory that writes the given rows as tables and leaves all other tables empty."""
    return lambda **tables: Dataset.write(tmp_path_factory.mktemp("data"), **tables)
