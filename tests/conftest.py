"""Shared fixtures for the Spark session and the edge-case and sample datasets."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.sql import SparkSession

from rxlists.operators.common import joins
from rxlists.operators.sheets import cleaning
from rxlists.session import build_session
from rxlists.sources.files import Location
from tests.support.odd_tables import write_edge_case_tables

# Plan small tables like large ones: no automatic broadcast, and several tasks per shuffle.
# The time zone has a DST transition within the date range of the edge-case tables.
CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}

# Reduce UI bookkeeping, which dominates the runtime of thousands of tiny stages.
LOW_OVERHEAD_SETTINGS = {
    "spark.sql.ui.retainedExecutions": "5",
    "spark.ui.retainedJobs": "20",
    "spark.ui.retainedStages": "20",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "2g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            **LOW_OVERHEAD_SETTINGS,
        }
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Lower all size thresholds so that small inputs exercise the skew-handling code paths."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 4)
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 4)
    monkeypatch.setattr(cleaning, "ROWS_PER_BLOCK", 4)
    monkeypatch.setattr(cleaning, "MAX_BLOCKS", 3)
    original_conf = {key: spark.conf.get(key) for key in CLUSTER_SETTINGS}
    for key, value in CLUSTER_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def failing_commit() -> Callable[..., AbstractContextManager]:
    """Provide a context manager that injects and expects a failure before or ``after`` a commit."""
    original_create_text = Location.create_text

    @contextmanager
    def inject_failure(after: bool = False) -> Iterator[None]:
        def failing_create_text(location: Location, text: str) -> None:
            if after:
                original_create_text(location, text)
            raise OSError("stopped by the test")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Location, "create_text", failing_create_text)
            with pytest.raises(Exception, match="stopped by the test"):
                yield

    return inject_failure


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    tables_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(tables_dir)
    return tables_dir


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(params=["odd", "sample"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over the edge-case tables (lowered thresholds) and sample tables (defaults)."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
