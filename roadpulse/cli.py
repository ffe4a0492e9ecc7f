"""Command-line interface: ``roadpulse <command> --option value ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from roadpulse.commands import batch, streams, training
from roadpulse.plans.catalog import collect_public_functions
from roadpulse.session import build_session

_FEED_HELP = "a folder or kafka://host:port/topic"
_OPTION_HELP = {
    "source": f"the feed of reading messages: {_FEED_HELP}",
    "input_feed": f"the feed of reading messages: {_FEED_HELP}",
    "serving_feed": f"the feed of enriched readings: {_FEED_HELP}",
    "alert_feed": f"the feed of alerts: {_FEED_HELP}",
    "sink": f"where the rows are stored: {_FEED_HELP}; 'preview' prints a few of each batch and keeps none",
    "ledger": "the folder in which ingestion notes what it has published",
    "serving_interval": "time between deliveries to the serving feed",
    "history": "a history table, the speed layer's lake, the master table or a gold table",
    "checkpoint": "the folder in which the job keeps its position and its memory",
    "interval": f"time between micro-batches, such as '1 minute'; '{streams.ONCE}' catches up and stops",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand for each public function in ``roadpulse.commands``."""
    parser = argparse.ArgumentParser(
        prog="roadpulse", description="Road-traffic analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, handler in collect_public_functions(batch, training, streams).items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        for param in inspect.signature(handler).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    required=param.default is param.empty,
                    default=param.default,
                    help=_OPTION_HELP.get(param.name),
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if none is provided."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("roadpulse").setLevel(logging.INFO)
    handler = options.pop("run")
    handler(spark or build_session(f"roadpulse {handler.__name__}"), **options)
