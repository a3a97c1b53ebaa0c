import logging
from contextlib import contextmanager

import pytest

from tests import builders
from txnrisk.operators.lookup import BROADCAST_LIMIT_SETTING
from txnrisk.session import build_session, session_settings
from txnrisk.sources import files

# On inputs this small, the optimising JIT compiler's overhead outweighs its speedup.
JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "txnrisk tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            # Use a fractional UTC offset (+05:30) to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small shuffles use all their partitions, as large ones do."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def no_broadcasts(spark, many_tasks):
    """Disable broadcast joins by treating every table as too large to broadcast."""
    with session_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture
def dying_swap(monkeypatch):
    """Return a context manager that simulates a job failure after the first rename."""

    @contextmanager
    def inject_failure():
        remaining_moves = [files.move]

        def move_once(*args):
            if not remaining_moves:
                raise OSError("lost the cluster")
            remaining_moves.pop()(*args)

        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="lost the cluster"
        ):
            patch.setattr(files, "move", move_once)
            yield

    return inject_failure


@pytest.fixture
def reports(caplog):
    """Capture job logs at INFO level and above."""
    caplog.set_level(logging.INFO, "txnrisk")
    return caplog


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return builders.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return builders.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def learnable_records():
    return builders.make_learnable_records(3000)


@pytest.fixture(scope="session")
def learnable_table(tmp_path_factory, learnable_records):
    return builders.write_records(
        tmp_path_factory.mktemp("learnable") / "table.parquet", learnable_records
    )
