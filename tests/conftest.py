import pytest

from dwellmap.sources.store import Store
from tests.odd_town import generate_edge_case_tables
from tests.support import build_local_session, write_input_tables


@pytest.fixture(scope="session")
def spark():
    return build_local_session()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture(scope="session")
def town(spark, tmp_path_factory):
    """Return a directory containing the generated edge-case input tables."""
    return write_input_tables(
        tmp_path_factory.mktemp("town"), **generate_edge_case_tables(seed=2)
    )
