from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from sessionflow import SessionTable, session_builder
from sessionflow.plans import available_plans
from tests.awkward_data import write_edge_case_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a SparkSession in a DST time zone, so every test also checks time zone independence."""
    root = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("sessionflow-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(root / "shared"))
        .config("spark.sql.warehouse.dir", str(root / "warehouse"))
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_data(data_dir)
    return str(data_dir)


@pytest.fixture
def table(spark: SparkSession, tmp_path) -> SessionTable:
    return SessionTable(spark, str(tmp_path / "sessions"))


@pytest.fixture(scope="module")
def start_plans(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[Callable]:
    """Yield a function that submits the plan for each selected `name` case of a test.

    The plans share one data directory. Query planning dominates their runtime on small data, so
    several run concurrently, each in its own SparkSession.
    """

    def run_plan(name: str, data_dir: str) -> pa.Table:
        return available_plans()[name](spark.newSession(), data_dir).toArrow()

    def submit_plans(test_func: Callable, data_dir: str) -> dict[str, Future[pa.Table]]:
        cases = (item for item in request.session.items if item.function is test_func)
        plan_names = dict.fromkeys(case.callspec.params["name"] for case in cases)
        return {name: pool.submit(run_plan, name, data_dir) for name in plan_names}

    pool = ThreadPoolExecutor(max_workers=5)
    yield submit_plans
    pool.shutdown(cancel_futures=True)
