import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from groundswell.session import build_session, session_settings
from tests.awkward import EDGE_CASE_ROWS
from tests.builders import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "groundswell tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Fail on codegen compilation errors instead of silently falling back to slower execution.
            "spark.sql.codegen.fallback": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A half-hour UTC offset and a DST transition within the data expose any time zone dependence.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def few_state_partitions(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield
    assert not spark.streams.active


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing one week of sample data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory with the sample data plus edge-case rows for every boundary condition in the jobs."""
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), base=sample_dir, **EDGE_CASE_ROWS
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))
