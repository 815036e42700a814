from __future__ import annotations

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from stockyard.session import build_session
from tests.awkward import generate_edge_case_tables, generate_boundary_value_tables
from tests.support import LARGE_DATA_CONF, TIME_ZONE, changed_settings, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "stockyard tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": TIME_ZONE,
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # These settings only reduce the overhead of running thousands of tiny queries.
            "spark.buffer.pageSize": "1m",
            "spark.default.parallelism": "4",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_sample(data_folder) -> str:
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def sample(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def extreme(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("extreme"), **generate_boundary_value_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def export(tmp_path_factory):
    """Return a factory that writes tables to a new export directory and returns its path.

    Tables that are not provided are written empty.
    """
    return lambda **tables: write_export(tmp_path_factory.mktemp("export"), **tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config until the test ends."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def as_if_large(settings):
    settings(LARGE_DATA_CONF)
