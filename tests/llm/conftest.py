import pytest

from tests.llm.support import documents, make_edge_case_rows


@pytest.fixture(scope="session")
def rows():
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return documents(spark, rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
