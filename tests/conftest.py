from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from roadpulse import settings
from roadpulse.session import build_session
from tests import towns
from tests.helpers import make_session

_SMALL_THRESHOLDS_CONFIG = {
    settings.MIN_SPLIT_ROWS.key: "8",
    settings.MAX_CELL_EDGES.key: "60",
    settings.BLOCK_PAIRS.key: "30",
    settings.REPLAY_BATCHES.key: "3",
    settings.COMPACTION_INTERVAL.key: "2",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    config = {
        "spark.master": "local[*]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("roadpulse tests", config)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting(spark) -> SparkSession:
    """Return a session with a non-UTC time zone and thresholds low enough to split small inputs."""
    return make_session(spark, _SMALL_THRESHOLDS_CONFIG)


@pytest.fixture(scope="session")
def as_if_large(spark) -> SparkSession:
    """Return a session like ``splitting`` with automatic broadcast joins disabled."""
    return make_session(
        spark,
        {**_SMALL_THRESHOLDS_CONFIG, "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_town(tmp_path_factory) -> str:
    return towns.write_tables(
        tmp_path_factory.mktemp("odd-town"), **towns.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_town(tmp_path_factory) -> str:
    return towns.write_tables(tmp_path_factory.mktemp("empty-town"))
