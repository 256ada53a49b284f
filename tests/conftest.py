import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lossbook.plans.datamart import Datamart
from tests import awkward_book
from tests.support import create_large_book_session, start_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture
def large_spark(spark) -> SparkSession:
    return create_large_book_session(spark)


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def large_sample_dir(samples) -> str:
    """Return the path to a sample with enough defaults to evaluate a model on held-out clients."""
    return f"{samples}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_book.tables())


@pytest.fixture
def mart(spark, tmp_path) -> Datamart:
    return Datamart(spark, str(tmp_path / "datamart"))
