import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from classgauge.runtime import build_session
from classgauge.sources.inputs import SCHEMAS
from classgauge.sources.merging import BucketedTable
from classgauge.sources.store import Table, Workspace
from tests.awkward_tables import make_edge_case_tables
from tests.support import planned_as_if_large, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A UTC+05:45 offset exposes any date or hour logic that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the sample tables with about 2,000 images."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Path to the sample tables with about 20,000 images."""
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Path to small tables in which nearly every row is an edge case."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """Path to an empty version of every input table."""
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "output"))


@pytest.fixture
def as_if_large(spark):
    with planned_as_if_large(spark):
        yield


@pytest.fixture
def stopping_at(monkeypatch):
    """Return a context manager that injects a failure when the n-th write to a table is staged but not committed."""

    @contextmanager
    def inject_failure(table_name: str, nth: int = 1):
        write_counter = count(1)

        def wrap_write(write):
            def write_then_fail(table, *args):
                write(table, *args)
                if table.root.name == table_name and next(write_counter) == nth:
                    raise OSError("stopped by the test")

            return write_then_fail

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            for table_cls in (Table, BucketedTable):
                patch.setattr(table_cls, "_write", wrap_write(table_cls._write))
            yield

    return inject_failure
