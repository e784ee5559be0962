"""Shared fixtures for the Spark session and input table directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from spillwatt.session import build_session
from spillwatt.warehouse.layout import Warehouse
from tests import messy
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # On tables this small, the optimising JIT compiler (C2) costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            # Use a time zone with daylight saving to expose time-zone-dependent behaviour.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values, and restore them after the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(setting):
    """Disable AQE coalescing so that small data spans multiple partitions, as large data would."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "a warehouse")


@pytest.fixture
def run_job(spark, tmp_path_factory):
    """Return a function that runs a job on the given rows, with all other input tables empty."""
    return lambda job, **tables: job(
        spark, write_tables(tmp_path_factory.mktemp("few"), **tables)
    )


@pytest.fixture(scope="session")
def supplied_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **messy.tables(seed=1))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the initial (pre-execution) physical plan of every Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
