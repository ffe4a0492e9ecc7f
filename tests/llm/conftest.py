from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from roadpulse import settings
from roadpulse.llm.joins import BROADCAST_ROWS
from tests.helpers import make_session


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """Return a session that forces large-corpus code paths: salted groups, small Arrow batches and shuffle joins."""
    config = {
        settings.MIN_SPLIT_ROWS.key: "8",
        settings.MAX_CELL_EDGES.key: "60",
        BROADCAST_ROWS.key: "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    return make_session(spark, config)


@pytest.fixture(params=["spark", "cramped"])
def either(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def large_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"
