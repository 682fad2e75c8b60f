"""Shared fixtures: a local Spark session, a per-test warehouse and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import build_session
from tallyhouse.sources.tables import small_frame
from tallyhouse.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = SparkSession.getActiveSession() or build_session(
        "tests", "local[4]", spark_conf
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(small_frame, spark)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark, "test")


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(params=["tables", "odd_tables"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the standard tables and its module's edge-case ``odd_tables``."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def write_tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a function that writes DataFrames, keyed by table name, to a new data directory."""

    def write(**dataframes: DataFrame) -> str:
        output_dir = tmp_path_factory.mktemp("tables")
        for name, df in dataframes.items():
            pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
        return str(output_dir)

    return write


def pytest_make_parametrize_id(argname: str) -> str | None:
    """Keep the full SQL text out of parametrized test IDs."""
    return "sql" if argname == "sql" else None
