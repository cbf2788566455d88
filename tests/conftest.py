import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import made_up
from tillhouse.session import build_session
from tillhouse.sources.target import Target

TEST_SESSION_CONFIG = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}
# Disable auto-broadcast joins and partition coalescing so small tables are planned like large ones.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", TEST_SESSION_CONFIG)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(setting: Callable[[str, str], None]) -> None:
    for name, value in LARGE_DATA_CONFIG.items():
        setting(name, value)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_extracts(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_extracts(
        tmp_path_factory.mktemp("empty"), made_up.make_empty_tables()
    )


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Build an operational table from dicts that specify only the columns of interest."""
    return partial(made_up.table, spark)


@pytest.fixture
def source(spark: SparkSession) -> Callable[..., dict[str, DataFrame]]:
    """Build valid single-row source tables, with optional per-table overrides."""

    def build_source(**overrides: list[dict]) -> dict[str, DataFrame]:
        tables = made_up.make_valid_tables(**overrides)
        return {
            name: made_up.table(spark, name, *rows) for name, rows in tables.items()
        }

    return build_source


@pytest.fixture
def target(spark: SparkSession, tmp_path: Path) -> Target:
    return Target(spark, str(tmp_path / "target"))
