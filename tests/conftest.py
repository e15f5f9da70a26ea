from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from showbill import load_tables
from showbill.distributed.groups import MIN_HOT_ROWS_CONF
from showbill.session import get_session
from tests.support import messy, sample
from tests.support.tables import write_tables

pytest_plugins = ["tests.support.side_by_side"]

# Tests run many queries on tiny datasets, so tune the JVM for fast startup rather than peak throughput.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A time zone with DST exposes any step that treats wall-clock times as instants.
            "spark.sql.session.timeZone": "Europe/London",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session with a low hot-key threshold, so that small datasets exercise the skew-handling path."""
    session = spark.newSession()
    session.conf.set(MIN_HOT_ROWS_CONF, "4")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    """Return a factory that writes tables (lists of tuples) to a new source folder. Omitted tables are empty."""
    sources_dir = tmp_path_factory.mktemp("sources")
    return lambda **tables: write_tables(
        Path(tempfile.mkdtemp(dir=sources_dir)), tables
    )


@pytest.fixture(scope="session")
def empty_dir(folder_of) -> str:
    return folder_of()


@pytest.fixture(scope="session")
def sample_with(spark, folder_of):
    """Return a factory that loads the hand-written sample dataset with optional table overrides."""
    return lambda **overrides: load_tables(
        spark, folder_of(**{**sample.TABLES, **overrides})
    )


@pytest.fixture(scope="session")
def t(sample_with):
    return sample_with()


@pytest.fixture(scope="session")
def messy_tables():
    return messy.tables(seed=1)


@pytest.fixture(scope="session")
def messy_dir(folder_of, messy_tables) -> str:
    return folder_of(**messy_tables)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
