"""End-to-end pipeline from the API call log through the input feed, lake and serving feed to the gold table."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from roadpulse.jobs import gold, ingest
from roadpulse.sources.feeds import open_feed
from roadpulse.streaming import speed_layer


@dataclass(frozen=True)
class PipelinePaths:
    input_feed: str
    failed_calls: str
    lake: str
    serving_feed: str
    checkpoint: str
    gold: str

    @classmethod
    def under(cls, base_dir: str) -> PipelinePaths:
        return cls(*(f"{base_dir}/{field.name}" for field in fields(cls)))


def run_live_pipeline(
    responses: DataFrame, watch_points: DataFrame, paths: PipelinePaths
) -> None:
    """Publish new API responses to the input feed, then process them into the lake and the serving feed."""
    spark = responses.sparkSession
    input_feed = open_feed(paths.input_feed)
    ingest.publish_calls(
        responses,
        watch_points,
        input_feed,
        paths.failed_calls,
        f"{paths.checkpoint}/ledger",
    )
    speed_layer.run_available_now(
        spark, input_feed, paths.lake, open_feed(paths.serving_feed), paths.checkpoint
    )


def run_full_pipeline(
    responses: DataFrame, watch_points: DataFrame, paths: PipelinePaths
) -> DataFrame:
    """Run the live pipeline on new API responses, then overwrite and return the gold table."""
    run_live_pipeline(responses, watch_points, paths)
    return gold.overwrite(
        speed_layer.lake_table(paths.lake).read(responses.sparkSession), paths.gold
    )
