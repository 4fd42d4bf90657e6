"""Shared fixtures for the Spark session and the input tables used in end-to-end tests.

By default, tests use small synthetic tables that cover edge cases. Pass ``--tables sf0.01`` to run the
same tests against that subdirectory of ``TEST_DATA_DIR`` instead.
"""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from adhorizon.runtime import build_session
from tests.support import made_up
from tests.support.compare import SqlResults


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="a folder in TEST_DATA_DIR to use instead of the made-up tables",
    )


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    if dataset_name := request.config.getoption("--tables", None):
        return _test_data_path(dataset_name)
    return made_up.write_tables(tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def sql(data_dir) -> SqlResults:
    return SqlResults(data_dir)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that the test writes to Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans
