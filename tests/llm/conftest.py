import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    add_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return add_conflicting_columns(make_documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return make_documents(spark, [])
