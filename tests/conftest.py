"""Shared Spark session and table fixtures."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starwright.session import build_session
from starwright.sources.warehouse import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import Row, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with daylight saving time to expose time zone dependencies."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    """Return a plain directory of realistic tables with about 8,000 staged lines."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir: Path) -> str:
    """Return the path to a dataset ten times the size of ``sample``, for behaviour that only appears at scale."""
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a plain directory of small edge-case tables."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a plain directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Warehouse]:
    """Return a factory that creates a persistent warehouse seeded with the given rows per table."""

    def make_warehouse(**tables: list[Row]) -> Warehouse:
        warehouse = Warehouse.create(spark, str(tmp_path_factory.mktemp("warehouse")))
        warehouse.adopt(write_tables(tmp_path_factory.mktemp("tables"), tables))
        return warehouse

    return make_warehouse


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    with ExitStack() as cleanup:

        def set_conf(name: str, value: str) -> None:
            cleanup.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)

        yield set_conf


@pytest.fixture
def nothing_is_small(configure: Callable[[str, str], None]) -> None:
    """Disable automatic broadcast joins to exercise the shuffle and salted join paths."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
