"""End-to-end tests that chain CLI commands into pipelines, as an operator would."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from roadpulse.cli import build_parser, main
from roadpulse.commands import batch, streams, training
from roadpulse.plans.catalog import collect_public_functions, get_reference_sql
from roadpulse.sources.dataset import SCHEMAS, table_path
from tests.comparison import assert_same_rows, run_sql

# Each pipeline writes its final output to ``@out``. ``@name`` resolves to an input table or a new per-pipeline directory.
PIPELINE_COMMANDS = {
    "layers one by one": """
        ingest --responses @flow_responses --points @watch_points --input-feed @input --failed-calls @failed \
            --ledger @ledger
        run-speed-layer --source @input --lake @lake --serving-feed @serving
        compact-lake --lake @lake
        reconcile --lake @lake --serving-feed @serving
        feed-dashboard --serving-feed @serving --views @views
        record-receipts --serving-feed @serving --table @receipts
        write-gold --history @lake --gold-table @out""",
    "layers at once": """
        run-layers --responses @flow_responses --points @watch_points --input-feed @input --failed-calls @failed \
            --lake @lake --serving-feed @serving --checkpoint @checkpoint --gold-table @out""",
    "daily gold": """
        build-daily-gold --history @speed_history --gold-table @out
        refresh-daily-gold --source @reading_messages --gold-table @out""",
    "master": """
        load-master --history @speed_history --master-table @master --keyless @keyless_readings
        merge-master --source @reading_messages --master-table @master --keyless @keyless_messages
        write-gold --history @master --gold-table @out""",
    "serving view": "refresh-serving-view --history @speed_history --source @reading_messages --view @out",
    "graph": "export-graph --segments @road_segments --nodes @road_nodes --wanted-roads @wanted_roads --output @out",
    "validation": "validate --source @reading_messages --lake @lake --quarantine @out",
    "resends": "drop-resends --source @reading_messages --sink @out",
    "state": "track-state --source @reading_messages --table @out",
    "zones": "track-zones --source @reading_messages --table @out",
    "overlay": "track-overlay --source @reading_messages --table @out",
    "lags": "attach-lags --source @reading_messages --sink @out",
    "neighbours from the map": """
        derive-links --points @watch_points --segments @road_segments --links @links
        attach-neighbors --source @reading_messages --links @links --sink @out""",
    "warm start": """
        train-online --history @speed_history --links @avenue_links --model @model
        learn-online --source @reading_messages --links @avenue_links --warm-start @model --sink @warm
        compare-starts --source @reading_messages --links @avenue_links --model @model --sink @out""",
    "shadows": "show-shadows --source @reading_messages --links @avenue_links --views @out",
    "ghosts": """
        train-ghosts --history @speed_history --model @model
        show-ghosts --source @reading_messages --model @model --sink @forecasts --views @out""",
    "forest": """
        train-forest --history @speed_history --model @model
        score-forest --source @reading_messages --model @model --sink @out""",
    "boosted trees": """
        train-boosted --history @speed_history --model @model
        score-boosted --source @reading_messages --model @model --sink @out""",
    "graph network": """
        train-graph-network --history @speed_history --links @avenue_links --model @model
        score-graph-network --source @reading_messages --links @avenue_links --model @model --table @out""",
    "jam alerts": "alert-jams --source @reading_messages --alert-feed @out",
    "slowdowns": "alert-slowdowns --source @reading_messages --history @speed_history --alert-feed @out",
    "outlook": """
        train-horizons --history @speed_history --model @horizons
        train-jam-risk --history @speed_history --model @risk
        train-jam-warning --history @speed_history --model @model
        warn-of-jams --source @reading_messages --model @model --sink preview --alert-feed @out""",
    "query": "query --name critical_points --data @data --output @out",
}
STREAMING_COMMANDS = {
    name.replace("_", "-") for name in collect_public_functions(streams)
}


@pytest.fixture(scope="module")
def outputs(spark, odd_town, tmp_path_factory):
    """Run the pipelines concurrently and yield futures for their ``@out`` directories, keyed by pipeline name."""
    input_paths = {
        "data": odd_town,
        **{name: table_path(odd_town, name) for name in SCHEMAS},
    }

    def run_pipeline(script: str, work_dir: str) -> str:
        for command, *options in map(str.split, script.strip().splitlines()):
            if command in STREAMING_COMMANDS:
                options += ["--checkpoint", f"@{command}", "--interval", "once"]
            resolved_args = (
                (
                    input_paths.get(arg[1:], f"{work_dir}/{arg[1:]}")
                    if arg[0] == "@"
                    else arg
                )
                for arg in options
            )
            main([command, *resolved_args], spark)
        return f"{work_dir}/out"

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                run_pipeline, script, str(tmp_path_factory.mktemp("chain"))
            )
            for name, script in PIPELINE_COMMANDS.items()
        }


@pytest.mark.parametrize("name", PIPELINE_COMMANDS)
def test_pipeline_writes_rows(spark, outputs, name):
    output_df = spark.read.parquet(
        outputs[name].result(), recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    assert output_df.count() > 0


def test_query_command_output_matches_reference_sql(spark, outputs, odd_town):
    assert_same_rows(
        spark.read.parquet(outputs["query"].result()),
        run_sql(odd_town, get_reference_sql("critical_points")),
    )


def test_pipelines_cover_all_commands():
    used_commands = {
        line.split()[0].replace("-", "_")
        for script in PIPELINE_COMMANDS.values()
        for line in script.strip().splitlines()
    }
    assert used_commands == set(collect_public_functions(batch, training, streams))


def test_lake_trigger_interval_defaults_to_three_minutes():
    options = build_parser().parse_args(
        "run-speed-layer --source a --lake b --serving-feed c --checkpoint d".split()
    )
    assert (options.interval, options.serving_interval) == ("3 minutes", "1 second")


def test_streaming_commands_have_no_default_sink():
    command_params = (
        inspect.signature(command).parameters
        for command in collect_public_functions(streams).values()
    )
    assert {
        params["sink"].default for params in command_params if "sink" in params
    } == {inspect.Parameter.empty}


def test_unknown_query_error_lists_available_queries(spark):
    with pytest.raises(SystemExit, match="city_congestion_hourly"):
        main(["query", "--name", "nonsense", "--data", "anywhere"], spark)
