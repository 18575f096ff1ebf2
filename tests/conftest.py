from __future__ import annotations

import os
from pathlib import Path

import hypothesis
import pytest

from spark_filesets import build_session, staging_root
from spark_filesets.session import session_settings
from tests import awkward_tables

# Disable deadlines: an example's run time depends on first-time imports and concurrent Spark activity.
hypothesis.settings.register_profile("untimed", deadline=None, database=None)
hypothesis.settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.filesets.cores": "2",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_input_tables(data_dir)
    return data_dir


@pytest.fixture
def staging(spark, tmp_path):
    """Return an empty staging root in which the library is allowed to delete files."""
    return staging_root(spark, tmp_path)
