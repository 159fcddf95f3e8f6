import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import datasets
from tripclock.session import build_session
from tripclock.sources.store import Store

pytest.register_assert_rewrite("tests.support.assertions")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with DST to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Test queries are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def sample() -> datasets.Dataset:
    """The provided tables at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return datasets.Dataset(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> datasets.Dataset:
    """Small synthetic tables covering the edge cases of each column type."""
    return datasets.write(
        tmp_path_factory.mktemp("awkward"), datasets.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> datasets.Dataset:
    return datasets.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["awkward", "sample", "empty"])
def data(request: pytest.FixtureRequest) -> datasets.Dataset:
    return request.getfixturevalue(request.param)
