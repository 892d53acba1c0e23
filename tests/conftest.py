from __future__ import annotations

import os

import pytest

from tests.awkward_tables import write_edge_case_tables
from txnrisk.operators.slicing import MIN_ROWS_SETTING
from txnrisk.session import create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a time zone with DST, which must not affect any wall-clock result.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Disable the C2 JIT compiler: its overhead does not pay off for many short queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def training_dir(samples) -> str:
    """Return the path to a dataset with enough fraud cases to evaluate a model."""
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(sample_dir, output_dir)
    return str(output_dir)


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark config options for the duration of one test."""
    config_keys = []

    def set_option(key: str, value) -> None:
        config_keys.append(key)
        spark.conf.set(key, value)

    yield set_option
    for key in config_keys:
        spark.conf.unset(key)


@pytest.fixture
def small_slices(configure):
    """Lower the row threshold so that skewed keys are split even in tiny tables."""
    configure(MIN_ROWS_SETTING, 10)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
