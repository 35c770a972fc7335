import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from movemart.session import build_session
from movemart.sinks.table import Table
from tests.messy_tables import generate_messy_tables
from tests.tables import SimulatedCrash, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark) -> SparkSession:
    """Return a session that treats all inputs as large, exercising the salting and splitting paths.

    Its time zone observes daylight saving time, which must not shift any timestamp.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def cluster(spark) -> SparkSession:
    """Return a session without auto-broadcast or AQE, so operators must handle skew themselves."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Callable[[str], str]:
    """Resolve the sample data directory for a scale factor, e.g. ``sample_data("0.01")``."""
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"], f"sf{scale}"))


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory) -> Callable[..., str]:
    """Write a fresh set of raw tables from lists of rows and return its directory."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stop_at_commit(monkeypatch) -> Callable[..., None]:
    """Simulate a single job crash just before or just after a given table version is committed."""
    original_commit = Table._commit

    def inject_crash(table_name: str, version: int, after: bool = False) -> None:
        def failing_commit(table: Table, new_version) -> None:
            if (
                not table.path.endswith(f"/{table_name}")
                or table.version.number + 1 != version
            ):
                return original_commit(table, new_version)
            monkeypatch.setattr(Table, "_commit", original_commit)
            if after:
                original_commit(table, new_version)
            raise SimulatedCrash(f"stopped at {table_name} version {version}")

        monkeypatch.setattr(Table, "_commit", failing_commit)

    return inject_crash
