import os
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import build_edge_case_tables
from tests.rows import write_snapshot
from ticketmill.session import session_builder
from ticketmill.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession that catches code assuming UTC, or that Python workers can import the library."""
    builder = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.showConsoleProgress", "false")
    )
    with chdir(tmp_path_factory.mktemp("spark")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession):
    """Override Spark config options for one test and restore them afterwards."""
    original_values = {}

    def set_options(options: dict) -> None:
        for name, value in options.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable partition coalescing and automatic broadcast joins so small DataFrames are planned like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))
