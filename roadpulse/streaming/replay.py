"""Backfill a streaming job by replaying archived messages in arrival order."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx, unix_micros

from roadpulse import settings
from roadpulse.functions import clock
from roadpulse.sources.feeds import FolderFeed

_QUANTILE_ACCURACY_PER_BATCH = 20


def replay(
    messages: DataFrame, feed_path: str, portions: int | None = None
) -> Iterator[FolderFeed]:
    """Publish the messages to a new feed in batches, yielding the feed after each batch.

    The caller runs its job to completion after every yield, so the job also resumes from its checkpoint each time.
    """
    feed = FolderFeed(feed_path)
    for batch_df in split_by_arrival_time(
        messages, portions or settings.REPLAY_BATCHES.of(messages.sparkSession)
    ):
        feed.publish(batch_df)
        yield feed


def split_by_arrival_time(
    messages: DataFrame, portions: int, arrival_col: str = "arrived_at"
) -> list[DataFrame]:
    """Split the messages by arrival time into at most ``portions`` batches of roughly equal size."""
    if portions == 1:
        return [messages]
    probabilities = [i / portions for i in range(1, portions)]
    quantiles = percentile_approx(
        unix_micros(arrival_col), probabilities, _QUANTILE_ACCURACY_PER_BATCH * portions
    )
    batches, remaining = [], messages
    for cutoff_micros in sorted(set(messages.agg(quantiles).first()[0] or ())):
        within_cutoff = col(arrival_col) <= clock.timestamp_literal(cutoff_micros)
        batches.append(remaining.filter(within_cutoff))
        remaining = messages.filter(~within_cutoff)
    return [*batches, remaining]
