from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rollcall.operators.skew import HOT_KEY_ROWS
from tests import made_up
from tests.support import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return start_session(str(tmp_path_factory.mktemp("shared")))


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the sample data directory, which has one subdirectory per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("messy"), made_up.generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def skewed_spark(spark) -> SparkSession:
    """Simulate large tables: low hot-key threshold, no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS, "12")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
