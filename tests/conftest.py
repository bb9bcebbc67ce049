import os
from pathlib import Path

import duckdb
import pytest

from orderlake.session import build_session
from orderlake.sources.lake import Lake
from orderlake.sources.location import Location
from tests.awkward_tables import write_tables

pytest.register_assert_rewrite("tests.comparison")

TABLES = ("order_export", "order_messages", "bronze_orders", "silver_orders")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in UTC+05:45 to expose any dependence on the session time zone."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("orderlake tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def open_database():
    def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect()
        for table in TABLES:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection

    return connect


@pytest.fixture(scope="session")
def database(open_database, data_dir):
    return open_database(data_dir)
