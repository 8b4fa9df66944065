import os
from pathlib import Path

import pytest

from hazelake.session import build_session
from hazelake.sources.lake import Lake
from tests.awkward import write_edge_case_tables
from tests.building import InputTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # A half-hour UTC offset with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_lake(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    return sample_lake("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_lake("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(
        InputTables(tmp_path_factory.mktemp("awkward"))
    ).folder


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return InputTables(tmp_path_factory.mktemp("empty")).folder


@pytest.fixture
def inputs(tmp_path):
    """Return empty input tables for a test to populate."""
    return InputTables(tmp_path / "lake")


@pytest.fixture
def lake(spark, inputs):
    """Return a lake backed by the ``inputs`` directory."""
    return Lake(spark, inputs.folder)
