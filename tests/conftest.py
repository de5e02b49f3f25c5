import os
from pathlib import Path

import pytest

from gridops.session import build_session
from tests.awkward_grid import generate_edge_case_tables
from tests.support import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        # The JVM's optimising JIT compiler is not worth its overhead on tiny tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # One test loses shuffle output every few seconds, which needs far more stage retries than the default.
        "spark.stage.maxConsecutiveAttempts": "100",
        # Results must not depend on the session time zone, so use an unusual one to expose any dependency.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return DataFolder(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_data():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_data():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return DataFolder.empty(tmp_path_factory.mktemp("awkward")).add(
        **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return DataFolder.empty(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data(tmp_path):
    """Provide empty tables that a test can populate with its own rows."""
    return DataFolder.empty(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
