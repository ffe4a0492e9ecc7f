"""Tests for query plan and session properties that matter on a cluster but are not visible in query results."""

from __future__ import annotations

import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from roadpulse.operators import asof, paths
from roadpulse.plans.catalog import QUERIES
from roadpulse.sources.files import Files
from roadpulse.workspace import (
    ScratchSpace,
    checkpoint,
    new_folder,
    get_app_checkpoint_dir,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "critical_points",
        "status_transitions",
        "timed_speed_lags",
        "neighbor_congestion",
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_data, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_data))
    assert (
        "PushedFilters: [IsNotNull(avenue), IsNotNull(event_time), IsNotNull(current_speed)]"
        in plan
    )
    assert "coords" not in plan and "confidence" not in plan


def test_lags_without_skew_use_one_shuffle(spark, small_data, plan_of):
    assert (
        plan_of(QUERIES["persistence_forecast_error"](spark, small_data)).count(
            ") Exchange"
        )
        == 1
    )


def test_lags_with_skewed_avenue_use_one_scan_and_one_shuffle(
    splitting, odd_town, plan_of
):
    plan = plan_of(QUERIES["speed_lag_features"](splitting, odd_town))
    assert "_piece" in plan
    assert (plan.count(") Scan parquet"), plan.count(") Exchange")) == (1, 1)


def test_response_body_is_parsed_once(spark, small_data, plan_of):
    assert (
        plan_of(QUERIES["feed_daily_health"](spark, small_data)).count("from_json(")
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_running_kpis",
        "critical_zones",
        "temporal_holdout_split",
        "bounding_box_congestion",
    ],
)
def test_global_sorts_and_range_joins_stay_distributed(
    splitting, odd_town, plan_of, name
):
    plan = plan_of(QUERIES[name](splitting, odd_town))
    assert not any(
        pattern in plan
        for pattern in ("SinglePartition", "CartesianProduct", "NestedLoopJoin")
    )


def test_shuffle_lookup_join_evaluates_facts_once(as_if_large, odd_town, monkeypatch):
    row_counter = as_if_large.sparkContext.accumulator(0)
    original_answer_span = asof._answer_span

    def answer_span_spy(*args):
        for batch in original_answer_span(*args):
            row_counter.add(len(batch))
            yield batch

    monkeypatch.setattr(asof, "_answer_span", answer_span_spy)
    assert (
        len(QUERIES["hop_centrality_features"](as_if_large, odd_town).collect())
        == row_counter.value
    )


def test_scratch_tables_are_removed_after_use(spark):
    with ScratchSpace(spark, "test") as scratch:
        (path,) = scratch.store(spark.range(3).coalesce(1)).inputFiles()
        assert Files(spark, path).exists(path)
    assert not Files(spark, path).exists(path)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint(spark.range(3)).count() == 3
    assert (
        configured_dir
        in spark.sparkContext.getCheckpointDir()
        in new_folder(spark, "anything")
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_app_checkpoint_dir(cluster_session)


def test_task_code_unpickles_without_package_installed():
    loader = "import pickle, sys; sys.modules['roadpulse'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", loader],
        input=cloudpickle.dumps(paths._visit),
        check=True,
    )


def test_application_exit_removes_intermediate_tables_and_keeps_outputs(tmp_path):
    script = f"""
from pyspark.sql import functions as F
from roadpulse.session import build_session
from roadpulse.workspace import LoopState, new_folder, store

spark = build_session(config={{"spark.master": "local[1]", "spark.checkpoint.dir": {str(tmp_path)!r}}})
rows, _ = LoopState(spark, "loop").save(store(spark.range(3), "step"), F.count("*"))
rows.write.parquet(new_folder(spark, "output"))
"""
    (tmp_path / "unrelated").touch()
    # Capturing the output also waits for the JVM, which exits shortly after the Python process.
    subprocess.run(
        [sys.executable, "-c", script], check=True, capture_output=True, timeout=300
    )
    assert [directory.name.partition("-")[0] for directory in tmp_path.glob("*/*")] == [
        "output"
    ]
    assert (tmp_path / "unrelated").exists()
